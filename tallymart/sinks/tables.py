"""Plain Parquet tables with staged writes.

Spark's built-in overwrite deletes the old data before writing the new. Here data is staged first
and then committed by writing one small state file. That file also stores the job's progress, such
as the last ingested batch, so progress is always consistent with the data.

Table data is stored in ``<path>/version=<n>``, an optionally partitioned directory that any Parquet
reader can open. A replace creates a new version, so readers of the old one are unaffected. An
append or update moves files into the current version, as Spark's own writers do; if interrupted,
the remaining moves are completed the next time the table is opened. Each table supports a single
writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.folders import Folder
from tallymart.operators.sizes import is_large
from tallymart.session import create_local_df
from tallymart.sinks.registry import register_table

Transform = Callable[[DataFrame], DataFrame]

# Maps each partition column name to a SQL expression of date, integer or boolean type.
Partitioning = Mapping[str, str]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A large write skips the shuffle if it has at most this many top-level partitions. Every task may
# then write a file to each of them.
_FEW_PARTITIONS_THRESHOLD = 64

_VERSION_PREFIX = "version="

# Prefixes of a version's numbered state file, before and after its file moves are applied.
_PLANNED = "_state/planned-"
_DONE = "_state/done-"


class StagedWrite(NamedTuple):
    """Uncommitted data in a table's staging ``folder``, not yet visible to readers."""

    schema: StructType
    folder: str
    partitioning: Partitioning

    def select(self, *columns: str) -> StagedWrite:
        """Project the schema to ``columns`` without rewriting the staged files."""
        return self._replace(schema=StructType([self.schema[name] for name in columns]))


class Table:
    """A Parquet table stored at ``path`` and optionally registered as ``catalog_name``.

    ``partitioning`` applies when the table is replaced; later writes keep the existing layout.
    Extra keyword arguments to a write are recorded in ``progress``.

    Writes shuffle rows by partition to limit the file count. A write can take a ``probe``, a
    DataFrame that is cheap to scan and has the same top-level partitions. If the probe is large and
    spans few partitions, the write skips the shuffle at the cost of producing more files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        catalog_name: tuple[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning or {}
        self._folder = Folder(spark, path)
        self._catalog_name = catalog_name
        self._own_files: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current() is not None

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata recorded by writes since the table was last replaced."""
        current = self._current()
        return current[1]["progress"] if current else {}

    @property
    def location(self) -> str:
        """The Parquet directory that contains exactly the current data."""
        return self._folder.path(self._opened()[0])

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        return StructType.fromJson(self._opened()[1]["schema"])

    def read(self, partitions: Collection[str] = ("",)) -> DataFrame:
        """Read the current data, or only the given ``partitions``, ignoring missing ones."""
        version, state = self._opened()
        folders = filter(
            self._folder.exists, (f"{version}/{name}" for name in partitions)
        )
        return self._scan(StructType.fromJson(state["schema"]), list(folders))

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table or, if absent, return an empty DataFrame with the schema of ``like``."""
        return self.read() if self.exists() else like.limit(0)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read one of this table's staged writes."""
        return self._scan(
            staged.schema, [staged.folder] if self._folder.exists(staged.folder) else []
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partition paths for ``rows``. An unpartitioned table uses the path ''."""
        path_segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.expr(sql).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, sql in self._opened()[1]["partitioning"].items()
        ]
        return {
            name
            for (name,) in rows.select(F.concat_ws("/", *path_segments))
            .distinct()
            .collect()
        }

    def write_draft(
        self, rows: DataFrame, probe: DataFrame | None = None
    ) -> StagedWrite:
        """Stage ``rows`` for a later ``replace`` or ``append`` to commit."""
        return self._write(rows, self.partitioning, probe=probe)

    def write_apart(
        self, rows: DataFrame, reject_table: Table, probe: DataFrame | None = None
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage valid rows for this table and the rest for ``reject_table`` in a single pass.

        The boolean column ``fit`` flags the valid rows and is not stored.
        """
        staged = self._write(
            rows, self.partitioning, apart_by={"fit": "fit <=> true"}, probe=probe
        )
        if self._folder.exists(f"{staged.folder}/fit=false"):
            self._folder.move(
                f"{staged.folder}/fit=false", staged.folder, into=reject_table._folder
            )
        rejected = staged._replace(schema=rows.drop("fit").schema)
        return rejected._replace(folder=f"{staged.folder}/fit=true"), rejected

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        probe: DataFrame | None = None,
        **progress: Any,
    ) -> Table:
        """Overwrite the table with ``rows`` and discard earlier progress."""
        staged = (
            rows if isinstance(rows, StagedWrite) else self.write_draft(rows, probe)
        )
        self._add_version(staged, progress)
        return self.register()

    def replace_with(
        self,
        staged: StagedWrite,
        other: Table,
        other_staged: StagedWrite,
        **progress: Any,
    ) -> Table:
        """Atomically replace this table and ``other``, which must share its parent directory.

        The new version of ``other`` becomes visible only once this table commits.
        """
        name = self.path.rpartition("/")[2]
        marker = f"_with-{uuid.uuid4().hex}"
        self._folder.create_text(f"{staged.folder}/{marker}", other.path)
        other._add_version(
            other_staged, progress, waits_for=[name, self._next_version(), marker]
        )
        self._add_version(staged, progress)
        other.note()
        return self.register()

    def append(self, rows: DataFrame | StagedWrite, **progress: Any) -> Table:
        """Append ``rows``, creating the table if necessary."""
        if not self.exists():
            return self.replace(rows, **progress)
        if isinstance(rows, StagedWrite):
            return self._switch(rows, [], progress)
        return self._switch(
            self._write(rows, self._opened()[1]["partitioning"]), [], progress
        )

    def update(
        self,
        partitions: Collection[str],
        retain_fn: Transform,
        added: DataFrame,
        **progress: Any,
    ) -> Table:
        """Rewrite ``partitions`` with the rows that ``retain_fn`` returns, and append ``added``.

        Added rows may belong to any partition. Retained rows are not shuffled. Superseded files
        written by this instance are deleted, which bounds storage use in a long-running job. Other
        superseded files are moved to ``_superseded``.
        """
        if not partitions:
            return self.append(added, **progress)
        version, state = self._opened()
        folders = [f"{version}/{name}".rstrip("/") for name in partitions]
        superseded = [
            f"{name}/{file}"
            for name in folders
            for file in self._folder.data_files(name)
        ]
        staged = self._write(
            added, state["partitioning"], in_place=retain_fn(self.read(partitions))
        )
        return self._switch(staged, superseded, progress)

    def note(self, **progress: Any) -> Table:
        """Update an existing table's progress metadata without changing its data."""
        return self._switch(None, [], progress)

    def register(self) -> Table:
        """Register the current version in the catalog, if the table has a catalog name."""
        if self._catalog_name:
            register_table(self.spark, *self._catalog_name, self.schema, self.location)
        return self

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder.path, folders))

    def _write(
        self,
        rows: DataFrame,
        partitioning: Partitioning,
        in_place: DataFrame | None = None,
        apart_by: Partitioning | None = None,
        probe: DataFrame | None = None,
    ) -> StagedWrite:
        partition_cols = {
            name: F.expr(sql)
            for name, sql in {**(apart_by or {}), **partitioning}.items()
        }
        output_df = rows.withColumns(partition_cols)
        if partitioning and (
            probe is None or not _fills_few_partitions(probe, partitioning)
        ):
            # Unlike repartition, rebalance splits skewed partitions.
            output_df = output_df.hint("rebalance", *partition_cols)
        if in_place is not None:
            output_df = output_df.unionByName(in_place.withColumns(partition_cols))
        with self._folder.new_entry("_staged-") as folder:
            output_df.write.parquet(
                self._folder.path(folder), partitionBy=[*partition_cols] or None
            )
        return StagedWrite(rows.schema, folder, partitioning)

    def _next_version(self) -> str:
        return f"{_VERSION_PREFIX}{max(self._folder.numbers(_VERSION_PREFIX), default=0) + 1}"

    def _add_version(
        self, staged: StagedWrite, progress: dict[str, Any], **extra_state: Any
    ) -> None:
        version = self._next_version()
        if self._folder.exists(staged.folder):
            self._folder.move(staged.folder, version)
        files = [*self._folder.data_files(version), f"{_DONE}0"]
        layout = {
            "schema": staged.schema.jsonValue(),
            "partitioning": dict(staged.partitioning),
        }
        state = json.dumps({"number": 0, **layout, "progress": progress, **extra_state})
        self._folder.create_text(f"{version}/{_DONE}0", state)
        self._own_files = {f"{version}/{file}" for file in files}

    def _switch(
        self,
        staged: StagedWrite | None,
        superseded: list[str],
        progress: dict[str, Any],
    ) -> Table:
        version, state = self._opened()
        state.pop("waits_for", None)
        commit_id, file_moves = state["number"] + 1, {}
        if staged:
            expected = (
                StructType.fromJson(state["schema"]).simpleString(),
                state["partitioning"],
            )
            if (
                actual := (staged.schema.simpleString(), staged.partitioning)
            ) != expected:
                raise ValueError(f"{self.path} holds {expected}, not {actual}.")
            files = self._folder.data_files(staged.folder)
            file_moves = {
                f"{staged.folder}/{file}": f"{version}/{file}" for file in files
            }
        state.update(
            number=commit_id, progress=state["progress"] | progress, arriving=file_moves
        )
        state["retired"] = [*superseded, f"{version}/{_DONE}{commit_id - 1}"]
        self._folder.create_text(f"{version}/{_PLANNED}{commit_id}", json.dumps(state))
        self._finish_switch(version, state)
        self._own_files |= {*file_moves.values(), f"{version}/{_DONE}{commit_id}"}
        if staged:
            self._folder.remove_own(staged.folder)
        return self.register()

    def _finish_switch(self, version: str, state: dict[str, Any]) -> None:
        """Apply a commit's file moves. File names are unique, so concurrent recovery is safe."""
        for staged_path, target_path in state["arriving"].items():
            self._folder.move_unless_gone(staged_path, target_path)
        for file in state["retired"]:
            if file in self._own_files:
                self._folder.remove_own(file)
                self._own_files.remove(file)
            else:
                self._folder.move_unless_gone(file, f"_superseded/{file}")
        planned_path, done_path = (
            f"{version}/{prefix}{state['number']}" for prefix in (_PLANNED, _DONE)
        )
        self._folder.move_unless_gone(planned_path, done_path)

    def _current(self) -> tuple[str, dict[str, Any]] | None:
        """Return the latest committed version and its state, completing any pending file moves."""
        for version in (
            f"{_VERSION_PREFIX}{number}"
            for number in self._folder.numbers(_VERSION_PREFIX)
        ):
            if state := _read_state(self._folder, f"{version}/{_PLANNED}"):
                self._finish_switch(version, state)
            state = state or _read_state(self._folder, f"{version}/{_DONE}")
            if state and (
                "waits_for" not in state or self._has_switched(*state["waits_for"])
            ):
                return version, state
        return None

    def _has_switched(self, sibling: str, version: str, marker: str) -> bool:
        folder = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/{sibling}/{version}"
        )
        return folder.exists(marker) and bool(
            folder.numbers(_PLANNED) or folder.numbers(_DONE)
        )

    def _opened(self) -> tuple[str, dict[str, Any]]:
        if current := self._current():
            return current
        raise FileNotFoundError(f"No table has been stored in {self.path}.")


def _fills_few_partitions(rows: DataFrame, partitioning: Partitioning) -> bool:
    top_level_expr, *_ = partitioning.values()
    return (
        is_large(rows)
        and rows.selectExpr(top_level_expr).distinct().count()
        <= _FEW_PARTITIONS_THRESHOLD
    )


def _read_state(folder: Folder, prefix: str) -> dict[str, Any] | None:
    commit_ids = folder.numbers(prefix)
    return (
        json.loads(folder.read_text(f"{prefix}{commit_ids[0]}")) if commit_ids else None
    )
