"""File-based tables with atomic writes.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses the
old rows. Each write therefore goes to a new numbered folder and is committed once Spark creates
its ``_SUCCESS`` marker. Committed data is never deleted, so a DataFrame also remains a stable
snapshot across later writes. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lpad,
    month,
    pmod,
    raise_error,
    substring_index,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import DateType, StructType

from gapwright.session import get_task_slots
from gapwright.sources.folders import entries, exists, move_into
from gapwright.sources.scratch import draft_folder

# Write kinds. A rewrite overwrites only the partitions that it contains. A revision contains
# upserted rows, and its folder name ends with the names of the key columns.
_APPEND = "append"
_REPLACE = "replace"
_REWRITE = "rewrite"
_REVISE = "revise-"

# Revisions are merged on read. The table is compacted once it exceeds this many folders.
MAX_REVISIONS = 100
# Java's legacy calendar skips ten days of this month, and Spark shifts them in pushed-down filters.
_CALENDAR_REFORM = "1582-10"

# Columns added by ``Table.dealt``: a row's partition and its hash bucket within that partition.
PART, SHARE = "_part", "_share"
# Sorting this many narrow rows takes about 150 MB of memory.
ROWS_PER_WRITER = 1_000_000

# Maps each partition to its row counts per distinct value, e.g. a month to its daily counts.
RowCounts = dict[str, list[int]]


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name, adding missing ones as null and dropping extra ones."""
    existing_columns = set(df.columns)
    missing_columns = {
        column.name: lit(None).cast(column.dataType)
        for column in schema
        if column.name not in existing_columns
    }
    return df.withColumns(missing_columns).to(schema.toNullable())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return align_to_schema(spark.range(0).select(), schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema, stored under ``path``.

    ``filed_by`` is the non-null partition column, which lets a merge read and rewrite only the
    affected partitions. A date column is partitioned by month, e.g. ``2024-06``.
    ``clustered_by`` is the sort order within files; rows with the same value in its first column
    are colocated.
    """

    spark: SparkSession
    path: str
    schema: StructType
    filed_by: str | None = None
    clustered_by: Sequence[str] = ()
    file_format: str = "parquet"
    # Committed writes are immutable, so their listings are cached and a stream lists each once.
    _listings: dict[str, dict] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        return bool(self._finished_writes())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self._scan([]))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        return self._current(self.live_folders(partitions))

    def matching(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        return self.near(df, keys).join(df.select(keys), keys, "left_semi")

    def near(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Read the table, pruning partitions and row groups that cannot contain a key of ``df``."""
        if self.filed_by not in keys:
            return self.read()
        partitions, in_range = self._extent(df)
        return self.read(partitions).filter(in_range)

    def partitions_of(self, df: DataFrame) -> RowCounts:
        """Return the target partitions of ``df`` with their row counts per ``filed_by`` value."""
        counts_df = df.groupBy(self.filed_by).count()
        partitions = defaultdict(list)
        for name, count in counts_df.select(self._partition(), "count").collect():
            partitions[name].append(count)
        return dict(partitions)

    def dealt(self, df: DataFrame, row_counts: Sequence[RowCounts]) -> DataFrame:
        """Repartition ``df`` across the write tasks of a partitioned and clustered table.

        ``row_counts`` has one entry per input that makes up ``df``; the number of write tasks
        scales with their total. Adds ``PART`` and ``SHARE``. Grouping by these and a key needs no
        further shuffle, nor does writing a DataFrame that still has them.
        """
        partition_sizes = Counter()
        for input_counts in row_counts:
            partition_sizes.update(
                {name: sum(counts) for name, counts in input_counts.items()}
            )
        num_writers = math.ceil(partition_sizes.total() / ROWS_PER_WRITER)
        # Use several buckets per write task to reduce skew from hashing.
        num_buckets = math.ceil(
            4 * max(partition_sizes.values(), default=0) / ROWS_PER_WRITER
        )
        bucketed_df = df.withColumns(
            {PART: self._checked_partition(), SHARE: self._share(num_buckets)}
        )
        if num_writers <= get_task_slots(self.spark):
            return bucketed_df.repartition(PART, SHARE)
        return bucketed_df.repartition(num_writers, PART, SHARE)

    def load(self, df: DataFrame, mode: str) -> DataFrame:
        """Write ``df`` in ``append`` or ``replace`` mode. Reject other modes to avoid data loss."""
        if mode not in (_APPEND, _REPLACE):
            raise ValueError(
                f"Unknown load mode {mode!r}; use {_APPEND!r} or {_REPLACE!r}"
            )
        return self._write(df, mode)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, _APPEND)

    def append_new(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Append the rows whose key is not yet stored.

        ``df`` should be materialized or cheap to recompute. The table is filtered to the incoming
        keys first, so a small batch never shuffles it.
        """
        return self.append(df.join(self.matching(df, keys), keys, "left_anti"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, which may itself read from this table."""
        return self._write(df, _REPLACE)

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Upsert ``df``, replacing all stored rows for each key that it contains.

        ``df`` is evaluated several times, so it should be materialized or cheap to recompute. A
        partitioned table rewrites the affected partitions, and ``keys`` must include ``filed_by``.
        An unpartitioned table writes only the new rows, and must always be given the same keys.
        """
        if df.isEmpty():
            return
        if self.filed_by:
            unchanged_df = self.read(self.partitions_of(df)).join(
                df.select(keys), keys, "left_anti"
            )
            self._write(
                unchanged_df.unionByName(align_to_schema(df, self.schema)), _REWRITE
            )
        elif self._scan(self.live_folders()).isEmpty():
            self.replace(df)
        else:
            self._write(df, _REVISE + "+".join(keys))
            self.compact(MAX_REVISIONS)

    def rewrite(self, df: DataFrame, is_changed: Column) -> None:
        """Overwrite each partition in which ``df`` has a row matching ``is_changed``.

        ``df`` must be repartitioned with ``dealt``. Finding the changed partitions up front would
        compute it twice, so they are observed while all rows are written to a staging folder, and
        only those partitions are then moved into the table.
        """
        observation = Observation()
        df = df.observe(
            observation, collect_set(when(is_changed, col(PART))).alias("touched")
        )
        with draft_folder(self.spark, self.path) as path:
            staging_table = replace(self, path=path)
            staging_table._write(df, _REWRITE)
            if changed_folders := staging_table.live_folders(
                observation.get["touched"]
            ):
                last_version = max(
                    (int(name.partition("-")[0]) for name in self._write_names()),
                    default=0,
                )
                folder = f"{self.path}/{last_version + 1:09d}-{_REWRITE}"
                # Move the marker last so that all partitions are committed atomically.
                success_marker = f"{path}/{staging_table._write_names()[0]}/_SUCCESS"
                for source in (*changed_folders, success_marker):
                    move_into(self.spark, source, folder)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition, or an unpartitioned table, that exceeds ``max_folders``."""
        fragmented = (
            folders for folders in self._live().values() if len(folders) > max_folders
        )
        if folders := list(chain.from_iterable(fragmented)):
            self._write(self._current(folders), _REWRITE if self.filed_by else _REPLACE)

    def live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders that hold the current rows, optionally limited to ``partitions``."""
        live = self._live()
        selected_partitions = (
            name for name in live if partitions is None or name in partitions
        )
        return [folder for name in selected_partitions for folder in live[name]]

    def superseded_folders(self) -> list[str]:
        """Return the overwritten or uncommitted folders, for cleanup by a retention job.

        The latest write is always excluded because it may still be in progress.
        """
        live = set(self.live_folders())
        return [
            folder
            for name in self._write_names()[:-1]
            for folder in self._by_partition(f"{self.path}/{name}").values()
            if folder not in live
        ]

    def _live(self) -> dict[str | None, list[str]]:
        live = defaultdict(list)
        for kind, folders in self._finished_writes():
            for name, folder in folders.items():
                live[name] = (
                    [folder] if kind in (_REPLACE, _REWRITE) else [*live[name], folder]
                )
        return live

    def _finished_writes(self) -> list[tuple[str, dict[str | None, str]]]:
        """Return the kind and folders of each committed write, starting at the last replace."""
        writes = []
        for name in reversed(self._write_names()):
            folder = f"{self.path}/{name}"
            if name not in self._listings and exists(self.spark, f"{folder}/_SUCCESS"):
                self._listings[name] = self._by_partition(folder)
            if name in self._listings:
                writes.append((_get_folder_kind(folder), self._listings[name]))
                if _get_folder_kind(folder) == _REPLACE:
                    break
        return writes[::-1]

    def _write_names(self) -> list[str]:
        return [name for name in entries(self.spark, self.path) if is_write(name)]

    def _by_partition(self, folder: str) -> dict[str | None, str]:
        if not self.filed_by:
            return {None: folder}
        names = [name for name in entries(self.spark, folder) if "=" in name]
        if not all(name.startswith("part=") for name in names):
            raise ValueError(
                f"{folder} has another layout; load its rows into a new table"
            )
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _partition(self) -> Column:
        value = col(self.filed_by)
        if isinstance(self.schema[self.filed_by].dataType, DateType):
            return concat(year(value), lit("-"), lpad(month(value), 2, "0"))
        return value.cast("string")

    def _checked_partition(self) -> Column:
        null_error = raise_error(f"{self.filed_by} must not be null in {self.path}")
        return coalesce(self._partition(), null_error)

    def _extent(self, df: DataFrame) -> tuple[list[str], Column]:
        """Return the partitions of ``df`` and a range predicate on its ``filed_by`` values."""
        bounds = (agg_func(self.filed_by).cast("string") for agg_func in (F.min, F.max))
        partitions, *bounds = df.agg(collect_set(self._partition()), *bounds).first()
        if _CALENDAR_REFORM in partitions:
            return partitions, lit(True)
        lower, upper = (
            lit(bound).cast(self.schema[self.filed_by].dataType) for bound in bounds
        )
        return partitions, col(self.filed_by).between(lower, upper)

    def _current(self, folders: list[str]) -> DataFrame:
        """Read ``folders``, dropping rows whose key appears in a later revision among them."""
        revisions = [
            folder for folder in folders if _get_folder_kind(folder).startswith(_REVISE)
        ]
        if self.filed_by or not revisions:
            return self._scan(folders)
        keys = _get_folder_kind(revisions[-1]).removeprefix(_REVISE).split("+")
        write_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        df = self._scan(folders).withColumn("write", write_name)
        last_revision_df = (
            self._scan(revisions)
            .groupBy(keys)
            .agg(F.max(write_name).alias("last_revision"))
        )
        is_superseded = (col("write") < col("last_revision")).eqNullSafe(True)
        return (
            df.join(last_revision_df, keys, "left")
            .filter(~is_superseded)
            .select(self.schema.names)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(folders, self.file_format, self.schema)

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        versions = [int(name.partition("-")[0]) for name in self._write_names()]
        folder = f"{self.path}/{max(versions, default=0) + 1:09d}-{kind}"
        partition_columns = ["part"] if self.filed_by else []
        df = self._at_writers(df, partition_columns)
        if self.clustered_by:
            df = df.sortWithinPartitions(*partition_columns, *self.clustered_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, self.file_format, partitionBy=partition_columns or None)
        return self._scan(list(self._by_partition(folder).values()))

    def _at_writers(self, df: DataFrame, partition_columns: list[str]) -> DataFrame:
        """Select the table and partition columns, and distribute the rows across write tasks."""
        if {PART, SHARE} <= set(df.columns):
            partitioned_schema = StructType([*self.schema, df.schema[PART]])
            return align_to_schema(df, partitioned_schema).withColumnRenamed(
                PART, "part"
            )
        df = align_to_schema(df, self.schema)
        if self.filed_by:
            df = df.withColumn("part", self._checked_partition())
        if self.clustered_by:
            df = df.withColumn("share", self._share()).hint(
                "rebalance", *partition_columns, "share"
            )
            df = df.drop("share")
        return df

    def _share(self, min_buckets: int = 1) -> Column:
        """Return a row's hash bucket. Partitioned tables use fewer buckets to avoid small files."""
        num_writers = get_task_slots(self.spark) // (8 if self.filed_by else 1)
        return pmod(
            xxhash64(self.clustered_by[0]), lit(max(num_writers, min_buckets, 1))
        )


def is_write(name: str) -> bool:
    """Return whether ``name`` has the ``<version>-<kind>`` format of a write folder."""
    version, _, kind = name.partition("-")
    return version.isdigit() and bool(kind)


def _get_folder_kind(folder: str) -> str:
    return folder.rpartition("/")[2].partition("-")[2]
