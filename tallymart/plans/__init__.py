"""The warehouse's models, from staging to the reporting table, and the jobs that build them."""
