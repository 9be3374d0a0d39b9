"""A plain partitioned Parquet table, updated by rewriting only the affected partitions.

Inserts are appended. For updates and deletes, the affected partitions are staged, then overwritten,
and only then is the staged copy deleted. An interrupted write therefore loses no rows, and the next
write completes it. Only one application may write at a time; a lock serializes its threads.

Overwrites delete files, so by default only files written in the current run can be overwritten. To
overwrite files from an earlier run, the table owner must name a function in ``OVERWRITE_SETTING``.
"""

import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from threading import RLock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmill.rules import ACTION_COLUMN, DELETED, INSERTED, SKIPPED, UNTOUCHED, UPDATED
from textmill.schemas import BOOLEAN, LONG, STRING, build_schema
from textmill.sources import hadoop
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace

OVERWRITE_SETTING = "spark.textmill.overwrite"
PARTITION_COLUMN = "part"
ROW_LOCATION_COLUMN = "place"

ChangePlanner = Callable[[DataFrame], DataFrame]
ReportBuilder = Callable[[DataFrame, DataFrame], DataFrame]
OverwriteStrategy = Callable[[DataFrameWriter, str], None]

_ROW_LOCATION_SCHEMA = build_schema(part=LONG, file_name=STRING, row_index=LONG)
_STAGING_DIR = "_staging"
_STATE_DIR = "_state"
_READY_PATH = f"{_STATE_DIR}/ready"
_ROWS_PER_BITMASK = 64
# Above this many updates, a sample of every _TRIAL_STEP-th row is compared first.
_BULK_UPDATE_THRESHOLD = 10_000
_TRIAL_STEP = 100
_table_locks: dict[str, AbstractContextManager] = {}
_made_in_this_run: dict[str, set[str]] = {}


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: row counts per action, and the report ``rows`` if requested."""

    counts: Counter[str]
    rows: DataFrame | None


def affected_rows(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a report of the rows affected by a write, each with its ``action``."""
    return changes.drop(ROW_LOCATION_COLUMN)


def labelled_rows(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a report of the full table after a write, with the ``action`` applied to each row."""
    joined_df = before.join(
        changes.select(ROW_LOCATION_COLUMN, ACTION_COLUMN).dropna(),
        ROW_LOCATION_COLUMN,
        "left",
    )
    unchanged_df = joined_df.fillna({ACTION_COLUMN: UNTOUCHED}).filter(
        F.col(ACTION_COLUMN).isin(SKIPPED, UNTOUCHED)
    )
    upserts_df = changes.filter(F.col(ACTION_COLUMN).isin(INSERTED, UPDATED)).drop(
        ROW_LOCATION_COLUMN
    )
    return upserts_df.union(unchanged_df.select(*upserts_df.columns))


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table. ``partition`` computes the ``part`` column, which is hidden from readers.

    ``flags`` are boolean expressions evaluated on every write and stored with each row, so that
    readers can filter on them without scanning the wide columns they depend on.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition: Column
    flags: Mapping[str, Column] = field(default_factory=dict)

    def turn(self) -> AbstractContextManager:
        """Return the table's in-process write lock. Reads concurrent with writes must also hold it."""
        return _table_locks.setdefault(self.location, RLock())

    def read(self, *hidden_columns: str, within: Column | None = None) -> DataFrame:
        """Read the table plus any requested flags or ``part``. The result is valid until the next write."""
        df = self._scan(self.location)
        for staging_dir in self._stopped_writes():
            df = df.filter(~partition_filter(self._parts(staging_dir))).unionByName(
                self._scan(staging_dir)
            )
        return (df if within is None else df.filter(within)).select(
            *self.schema.names, *hidden_columns
        )

    def parts_for(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values for the given rows."""
        return [part for (part,) in rows.select(self.partition).distinct().collect()]

    def files(self) -> set[str]:
        """Return the table's data file paths. Each write produces new file names."""
        return set(self._scan(self.location).inputFiles())

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        with self._writing():
            self._writer(rows).mode("append").parquet(self.location)

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Insert or update rows by a unique ``key``. Each key must map to a single partition."""
        action = F.when(F.isnull(ROW_LOCATION_COLUMN), INSERTED).otherwise(UPDATED)

        def plan_upsert(current_df: DataFrame) -> DataFrame:
            return rows.join(
                current_df.select(key, ROW_LOCATION_COLUMN), key, "left"
            ).withColumn(ACTION_COLUMN, action)

        with self.turn(), temporary_workspace(self.spark) as scratch_dir:
            if hadoop.exists(self.spark, self.location):
                rows = stage(rows.select(*self.schema.names), scratch_dir)
                self.apply(plan_upsert, within=partition_filter(self.parts_for(rows)))
            else:
                self.append(rows)

    def apply(
        self,
        planner: ChangePlanner,
        within: Column | None = None,
        report: ReportBuilder | None = None,
    ) -> WriteResult:
        """Apply the changes ``planner`` derives from the table, optionally filtered by ``within``.

        ``planner`` receives each row with its current location in ``place``. It returns the affected
        rows, each with an ``action`` and, except for inserts, its ``place``. Omitted columns become
        null. Partitions with no changed values are not rewritten.
        """
        with self._writing(), temporary_workspace(self.spark) as scratch_dir:
            row_location = F.struct(
                PARTITION_COLUMN, "_metadata.file_name", "_metadata.row_index"
            )
            stored = self._scan(self.location).withColumn(
                ROW_LOCATION_COLUMN, row_location
            )
            before = (stored if within is None else stored.filter(within)).drop(
                PARTITION_COLUMN
            )
            change_fields = (
                self.schema.fields
                + build_schema(
                    **{ACTION_COLUMN: STRING, ROW_LOCATION_COLUMN: _ROW_LOCATION_SCHEMA}
                ).fields
            )
            changes = stage(planner(before).to(StructType(change_fields)), scratch_dir)
            counts = Counter()
            partitions_by_action = {INSERTED: set(), UPDATED: set(), DELETED: set()}
            source_expr = F.coalesce(
                f"{ROW_LOCATION_COLUMN}.{PARTITION_COLUMN}", self.partition
            )
            partition_moves = set()
            counts_df = changes.groupBy(
                ACTION_COLUMN, source_expr, self.partition.alias("target")
            ).count()
            for action, source, target, row_count in counts_df.collect():
                counts[action] += row_count
                partitions_by_action.setdefault(action, set()).add(source)
                if action == UPDATED:
                    partition_moves.add((source, target))
            report_df = report and checkpoint_rows(report(before, changes))

            stale_partitions = partitions_by_action[DELETED]
            if counts[UPDATED] > _BULK_UPDATE_THRESHOLD:
                # One changed row in the sample marks a partition stale; only the rest need a full comparison.
                is_sampled = (
                    F.col(f"{ROW_LOCATION_COLUMN}.row_index") % _TRIAL_STEP == 0
                )
                stale_partitions |= self._differing_parts(
                    stored.filter(is_sampled),
                    changes.filter(is_sampled),
                    partition_moves,
                    stale_partitions,
                )
            stale_partitions |= self._differing_parts(
                stored, changes, partition_moves, stale_partitions
            )
            upserts_df = changes.filter(F.col(ACTION_COLUMN).isin(INSERTED, UPDATED))
            if stale_partitions:
                obsolete_df = changes.filter(
                    F.col(ACTION_COLUMN).isin(UPDATED, DELETED)
                ).select(ROW_LOCATION_COLUMN)
                unchanged_df = _exclude_rows_by_location(
                    stored.filter(partition_filter(stale_partitions)),
                    obsolete_df,
                    scratch_dir,
                )
                new_df = upserts_df.filter(self.partition.isin(stale_partitions))
                self._replace(
                    unchanged_df.unionByName(new_df, allowMissingColumns=True),
                    stale_partitions,
                )
            if append_partitions := partitions_by_action[INSERTED] - stale_partitions:
                new_df = upserts_df.filter(
                    (F.col(ACTION_COLUMN) == INSERTED)
                    & self.partition.isin(append_partitions)
                )
                self._writer(new_df).mode("append").parquet(self.location)
            return WriteResult(counts, report_df)

    def overwriter(self) -> OverwriteStrategy:
        """Return the overwrite strategy, or raise if none is allowed. Call before any costly model calls."""
        if strategy_name := self.spark.conf.get(OVERWRITE_SETTING, None):
            return pkgutil.resolve_name(strategy_name)
        with self.turn():
            if self._entries() - _made_in_this_run.get(self.location, set()):
                raise PermissionError(
                    f"{self.location} has files of an earlier run; to let jobs replace them, set"
                    f" {OVERWRITE_SETTING} to a module:function that takes (writer, location)"
                )
        return lambda writer, location: writer.mode("overwrite").parquet(location)

    def create_view(self, name: str) -> None:
        """Create a SQL view over the table if the view does not already exist."""
        with self._writing():
            if not self._parts(self.location):
                # The view needs at least one file for schema inference.
                self._empty().drop(PARTITION_COLUMN).write.parquet(
                    f"{self.location}/{PARTITION_COLUMN}=0"
                )
        escaped_path = hadoop.escape_glob(self.location).replace("`", "``")
        columns = ", ".join(self.schema.names)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM parquet.`{escaped_path}`"
        )

    def _differing_parts(
        self,
        stored: DataFrame,
        changes: DataFrame,
        partition_moves: set[tuple[int, int]],
        stale_partitions: set[int],
    ) -> set[int]:
        """Return the source and target partitions of updated rows whose values actually changed.

        ``partition_moves`` holds (source, target) pairs. Pairs with both already stale need no comparison.
        """
        candidate_partitions = {
            source
            for source, target in partition_moves
            if not {source, target} <= stale_partitions
        }
        if not candidate_partitions:
            return set()
        column_hashes = F.array(*map(F.xxhash64, self.schema.names))
        old_df = stored.filter(partition_filter(candidate_partitions)).select(
            ROW_LOCATION_COLUMN, PARTITION_COLUMN, column_hashes.alias("old")
        )
        new_df = changes.filter(F.col(ACTION_COLUMN) == UPDATED)
        new_df = new_df.select(
            ROW_LOCATION_COLUMN,
            self.partition.alias("target"),
            column_hashes.alias("new"),
        )
        partition_moves = (
            old_df.join(new_df, ROW_LOCATION_COLUMN)
            .filter("old != new")
            .select(PARTITION_COLUMN, "target")
            .distinct()
        )
        return {part for move in partition_moves.collect() for part in move}

    def _replace(self, rows: DataFrame, partitions: set[int]) -> None:
        overwrite = self.overwriter()
        with hadoop.own_folder(
            self.spark, f"{self.location}/{_STAGING_DIR}", keep_if=_READY_PATH
        ) as staging_dir:
            self._writer(rows).parquet(staging_dir)
            for name in (
                *(
                    f"{PARTITION_COLUMN}={part}"
                    for part in partitions - self._parts(staging_dir)
                ),
                _READY_PATH,
            ):
                hadoop.make_folder(self.spark, f"{staging_dir}/{name}")
            self._install(staging_dir, overwrite)

    def _install(self, staged: str, overwrite: OverwriteStrategy) -> None:
        staged_df = self._scan(staged)
        overwrite(
            staged_df.write.partitionBy(PARTITION_COLUMN).option(
                "partitionOverwriteMode", "dynamic"
            ),
            self.location,
        )
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
        for part in self._parts(staged) - set(
            map(part_of_file, staged_df.inputFiles())
        ):
            overwrite(
                self._empty().drop(PARTITION_COLUMN).write,
                f"{self.location}/{PARTITION_COLUMN}={part}",
            )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """Acquire the write lock, recover interrupted writes and track the files the block creates."""
        with self.turn():
            hadoop.make_folder(self.spark, self.location)
            prior_run_entries = self._entries() - _made_in_this_run.get(
                self.location, set()
            )
            try:
                if interrupted_writes := self._stopped_writes():
                    overwrite = self.overwriter()
                    for staging_dir in interrupted_writes:
                        self._install(staging_dir, overwrite)
                        for cleanup_dir in (f"{staging_dir}/{_STATE_DIR}", staging_dir):
                            overwrite(self._empty().write, cleanup_dir)
                    _made_in_this_run[self.location] = (
                        self._entries() - prior_run_entries
                    )
                yield
            finally:
                _made_in_this_run[self.location] = self._entries() - prior_run_entries

    def _entries(self) -> set[str]:
        return self.files() | set(self._stopped_writes())

    def _stopped_writes(self) -> list[str]:
        staging_root = f"{self.location}/{_STAGING_DIR}"
        staging_dirs = (
            f"{staging_root}/{name}"
            for name in hadoop.list_child_names(self.spark, staging_root)
        )
        return [
            path
            for path in staging_dirs
            if hadoop.exists(self.spark, f"{path}/{_READY_PATH}")
        ]

    def _parts(self, folder: str) -> set[int]:
        partition_specs = (
            name.partition("=") for name in hadoop.list_child_names(self.spark, folder)
        )
        return {
            int(value)
            for column, _, value in partition_specs
            if column == PARTITION_COLUMN
        }

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.to(self.schema).withColumns(
            {**self.flags, PARTITION_COLUMN: self.partition}
        )
        # Rebalance to write one file per small partition and to split skewed partitions.
        return rows.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        )

    def _scan(self, folder: str) -> DataFrame:
        if not hadoop.exists(self.spark, folder):
            return self._empty()
        # Override the session config: skipping a file would lose its rows on the next write.
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.schema(self._stored_schema).parquet(hadoop.escape_glob(folder))

    def _empty(self) -> DataFrame:
        return self.spark.range(0).limit(0).to(self._stored_schema)

    @property
    def _stored_schema(self) -> StructType:
        hidden_schema = build_schema(**dict.fromkeys(self.flags, BOOLEAN), part=LONG)
        return StructType(self.schema.fields + hidden_schema.fields)


def partition_filter(partitions: Iterable[int]) -> Column:
    """Return a predicate that restricts a read or write to the given partitions."""
    return F.col(PARTITION_COLUMN).isin(list(partitions))


def part_of_file(path: str) -> int:
    """Parse the partition value from a data file's path."""
    return int(path.split("/")[-2].removeprefix(f"{PARTITION_COLUMN}="))


def _exclude_rows_by_location(
    rows: DataFrame, locations_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the rows whose location is not in ``locations_df``.

    The locations are encoded as bitmasks and materialized, so Spark knows their size and can
    broadcast them instead of shuffling the rows with their text columns.
    """
    row_index = F.col(f"{ROW_LOCATION_COLUMN}.row_index")
    bit_offset = row_index % _ROWS_PER_BITMASK
    join_keys = {
        "_part": F.col(f"{ROW_LOCATION_COLUMN}.{PARTITION_COLUMN}"),
        "_file_name": F.col(f"{ROW_LOCATION_COLUMN}.file_name"),
        "_first_row": row_index - bit_offset,
    }
    row_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset.cast("int")
    )
    masks_df = stage(
        locations_df.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.bit_or(row_bit).alias("_mask")),
        scratch_dir,
    )
    joined_df = rows.withColumns(join_keys).join(masks_df, list(join_keys), "left")
    return joined_df.filter(F.zeroifnull("_mask").bitwiseAND(row_bit) == 0).select(
        *rows.columns
    )
