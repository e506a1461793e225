"""Default dates for job parameters.

They are fixed rather than read from the system clock so that runs are reproducible.
"""

from datetime import date, datetime

# The reporting date, and the times of the current and previous freshness checks on that date.
TODAY = date(2024, 1, 31)
CHECK_TIME = datetime(2024, 1, 31, 12)
PREVIOUS_CHECK = datetime(2024, 1, 31)

# Incremental jobs use rows loaded before this time for the initial build, then apply the rest.
FIRST_BUILD_CUTOFF = datetime(2024, 1, 1)

# Revenue rows loaded between this time and the cutoff arrive in the ledger late, after newer rows.
LATE_LOAD_START = datetime(2023, 7, 1)

# A streaming job that replays history is stopped and restarted at these load times.
REPLAY_CUTOFFS = (datetime(2023, 7, 1), datetime(2024, 1, 1))

# The inclusive range of order dates that a backfill recomputes.
BACKFILL_FIRST_DAY = date(2023, 12, 1)
BACKFILL_LAST_DAY = date(2023, 12, 31)

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2023, 10, 1)

# The order forecast is trained on data between these dates and begins at FORECAST_START.
HISTORY_START = date(2022, 1, 1)
FORECAST_START = date(2024, 1, 1)
