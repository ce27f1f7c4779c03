"""Result tables stored as plain partitioned Parquet and updated one partition at a time.

Any Parquet reader can open them. Each table supports only one writer at a time.
"""

import dataclasses
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.functions.weeks import week_start_col
from regulars.sources import files, schemas, scratch

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A bucketed table gets one bucket per this many source bytes, and at least MIN_BUCKETS.
TARGET_BUCKET_BYTES = 256 << 20
MIN_BUCKETS = 8

Partitions = set[str]


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch directory for the job's tables."""
    return str(out_dir) if out_dir else scratch.create_scratch_dir(spark)


def with_week_partition(rows: DataFrame, date_col: str = "week") -> DataFrame:
    """Add `partition_date`, the Monday on or before the date or local timestamp in `date_col`."""
    return rows.withColumn(
        "partition_date", week_start_col(F.col(date_col).cast("date"))
    )


def with_bucket(rows: DataFrame, key_col: str, num_buckets: int) -> DataFrame:
    """Add `bucket`, the hash partition column for tables that have a key but no date."""
    return rows.withColumn(
        "bucket", F.pmod(F.xxhash64(key_col), F.lit(num_buckets)).cast("int")
    )


def estimate_num_buckets(source_df: DataFrame) -> int:
    """Estimate a table's bucket count from the scan size of `source_df`."""
    return max(MIN_BUCKETS, files.estimate_size_bytes(source_df) // TARGET_BUCKET_BYTES)


def resolve_num_buckets(source_df: DataFrame, path: str, requested: int = 0) -> int:
    """Return the table's bucket count, fixed at creation to `requested` or a size estimate."""
    spark = source_df.sparkSession
    layout_path = f"{path}/_layout"
    if not files.exists(spark, layout_path):
        # Legacy tables that predate the layout metadata have MIN_BUCKETS buckets.
        num_buckets = (
            MIN_BUCKETS
            if files.list_directory(spark, path)
            else requested or estimate_num_buckets(source_df)
        )
        files.write_metadata(spark, layout_path, {"buckets": num_buckets})
    num_buckets = files.read_metadata(spark, layout_path)["buckets"]
    if requested not in (0, num_buckets):
        raise ValueError(f"{path} has {num_buckets} buckets, not {requested}")
    return num_buckets


def collect_partitions(rows: DataFrame, partition_col: str) -> Partitions:
    """Collect the distinct partition values of `rows`, at most one per week or bucket."""
    values_df = (
        rows.select(partition_col)
        .distinct()
        .select(F.col(partition_col).cast("string"))
    )
    return _format_partition_values(value for (value,) in values_df.collect())


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A Parquet table partitioned by a single date or integer column of `schema`.

    With `rebalance`, multi-partition writes are shuffled first, so that small partitions produce
    few files and large ones are split across many tasks. `codec` overrides the session's Parquet
    compression.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str = "partition_date"
    rebalance: bool = True
    codec: str | None = None

    def partitions(self) -> Partitions:
        """List the partitions that have a directory, including empty ones."""
        prefix = f"{self.partition_by}="
        entries = files.list_directory(self.spark, self.path)
        return {
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows of `partitions` (default: all). An unwritten table is empty."""
        selected = self.partitions()
        if partitions is not None:
            selected &= _format_partition_values(partitions)
        if not selected:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs)
        # Explicit paths avoid listing other partitions and give joins an accurate size estimate.
        return self._open(
            self.path, [self._folder(partition) for partition in sorted(selected)]
        )

    def replace(self, rows: DataFrame, partitions: Iterable | None = None) -> None:
        """Overwrite the given partitions (default: all) with `rows`.

        Other partitions are unchanged, even if `rows` has data for them. A target partition that
        receives no rows is emptied. An interrupted overwrite can be completed by rerunning it.
        """
        stale_partitions = self.partitions()
        if partitions is not None:
            partitions = _format_partition_values(partitions)
            rows = rows.filter(self._is_in(partitions))
            stale_partitions &= partitions
        self._overwrite(self._balanced(rows, partitions), stale_partitions)

    def add_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in their partition, so reruns are idempotent."""
        if self.partitions():
            existing_df = self.read(collect_partitions(rows, self.partition_by))
            rows = rows.join(
                existing_df,
                [rows[k].eqNullSafe(existing_df[k]) for k in key_cols],
                "left_anti",
            )
        # With the default attempt ID, files left by a killed append would be committed too.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        writer = self._balanced(rows).write.options(**attempt_options)
        writer.partitionBy(self.partition_by).parquet(
            self.path, "append", compression=self.codec
        )

    def seed(self, rows: Callable[[], DataFrame]) -> bool:
        """Run or resume the table's initial load. Return False if it is already initialized."""
        marker_path = f"{self.path}/_seeding"
        if not files.exists(self.spark, marker_path):
            if self.partitions() or files.exists(self.spark, f"{self.path}/_applied"):
                return False
            files.write_metadata(self.spark, marker_path, {})
        self.replace(rows())
        files.move(self.spark, marker_path, f"{self.path}/_applied/seed")
        return True

    def merge(
        self,
        rewrite_fn: Callable[[], tuple[DataFrame, Partitions]],
        change_id: str | None = None,
        staged: "StoredTable | None" = None,
    ) -> Partitions:
        """Replace partitions with rows derived from this table, and return those partitions.

        `rewrite_fn` returns the new rows and the partitions they replace. The rows cannot be
        recomputed once the table is partially overwritten, so they are written once to a staging
        directory and then renamed into place; the next merge completes an interrupted swap. Old
        partitions are moved to `_replaced` for the table's owner to retain or delete. Merges with
        the same `change_id` are applied only once.

        `rewrite_fn` may write some of the new rows directly to `staged`, a table from `staging`.
        """
        change_id = change_id or uuid.uuid4().hex
        self.finish_pending()
        if applied_manifest := files.read_metadata(
            self.spark, f"{self.path}/_applied/{change_id}"
        ):
            log.info("%s: skipping %s, which is already applied", self.path, change_id)
            return set(applied_manifest["partitions"])

        replacement_df, partitions = rewrite_fn()
        if partitions:
            staged = staged or self.staging()
            writer = self._balanced(replacement_df, partitions).write.partitionBy(
                self.partition_by
            )
            writer.parquet(staged.path, "append", compression=self.codec)
            manifest = {
                "rows": staged.path.removeprefix(self.path),
                "partitions": sorted(partitions),
                "filled": sorted(staged.partitions()),
            }
            files.write_metadata(
                self.spark, f"{self.path}/_pending/{change_id}", manifest
            )
            self._publish(change_id)
        return partitions

    def staging(self) -> "StoredTable":
        """Return a new staging table for the output of a single merge."""
        return dataclasses.replace(self, path=f"{self.path}/_staged/{uuid.uuid4().hex}")

    def stage_except(self, rows: DataFrame, exclude_condition: Column) -> DataFrame:
        """Write `rows` to this staging table and return the excluded rows, in a single pass.

        Rows matching `exclude_condition` are routed through the null partition, so `rows` must
        have no null partition values. They are returned without the partition column.
        """
        routed_df = rows.withColumn(
            self.partition_by, F.when(~exclude_condition, F.col(self.partition_by))
        )
        writer = self._balanced(routed_df).write.partitionBy(self.partition_by)
        writer.parquet(self.path, compression=self.codec)
        excluded_table = dataclasses.replace(self, path=f"{self.path}/held_back")
        if NULL_PARTITION in self.partitions():
            files.move(
                self.spark,
                self._folder(NULL_PARTITION),
                excluded_table._folder(NULL_PARTITION),
            )
        return excluded_table.read().drop(self.partition_by)

    def fold(
        self,
        rows: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> Partitions:
        """Merge `rows` into their partitions, reducing existing and new rows with `combine_fn`.

        `rows` should be materialized, as its partitions are collected before it is merged.
        """

        def rewrite_partitions() -> tuple[DataFrame, Partitions]:
            affected = collect_partitions(rows, self.partition_by)
            return combine_fn(self.read(affected).unionByName(rows)), affected

        return self.merge(rewrite_partitions, change_id)

    def swap(
        self, rows: DataFrame, key_cols: Sequence[str], change_id: str | None = None
    ) -> Partitions:
        """Upsert `rows`, replacing all existing rows with matching keys.

        The `was_in` array column of `rows` lists the partitions that may contain those keys. Only
        these and the destination partitions are read.
        """

        def rewrite_partitions() -> tuple[DataFrame, Partitions]:
            affected_col = F.explode(
                F.array_append("was_in", F.col(self.partition_by))
            ).alias("touched")
            affected = collect_partitions(rows.select(affected_col), "touched")
            unchanged_df = self.read(affected).join(rows, list(key_cols), "left_anti")
            return unchanged_df.unionByName(rows.select(unchanged_df.columns)), affected

        return self.merge(rewrite_partitions, change_id)

    def finish_pending(self) -> None:
        """Complete any merge that was interrupted while swapping partitions."""
        for change_id in files.list_directory(self.spark, f"{self.path}/_pending"):
            log.warning("%s: finishing the interrupted merge %s", self.path, change_id)
            self._publish(change_id)

    def _publish(self, change_id: str) -> None:
        pending_path = f"{self.path}/_pending/{change_id}"
        manifest = files.read_metadata(self.spark, pending_path)
        staged = dataclasses.replace(self, path=self.path + manifest["rows"])
        backup = dataclasses.replace(self, path=f"{self.path}/_replaced/{change_id}")
        to_publish = staged.partitions()
        to_clear = set(manifest["partitions"]) - set(manifest["filled"])
        log.info("%s: swapping in %d partitions", self.path, len(to_publish))
        for partition in sorted(to_publish | to_clear):
            if files.exists(self.spark, self._folder(partition)):
                files.move(
                    self.spark, self._folder(partition), backup._folder(partition)
                )
            if partition in to_publish:
                files.move(
                    self.spark, staged._folder(partition), self._folder(partition)
                )
        files.move(self.spark, pending_path, f"{self.path}/_applied/{change_id}")

    def _overwrite(self, rows: DataFrame, stale_partitions: Partitions) -> None:
        log.info(
            "%s: writing, in place of %d stored partitions",
            self.path,
            len(stale_partitions),
        )
        folders = [self._folder(partition) for partition in stale_partitions]
        old_files = {
            folder: files.find_any_entry(self.spark, folder) for folder in folders
        }
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition_by).parquet(
            self.path, "overwrite", compression=self.codec
        )
        # Dynamic overwrite skips partitions that get no rows; detect them by their leftover files.
        for folder, file_name in old_files.items():
            if file_name and files.exists(self.spark, f"{folder}/{file_name}"):
                log.info("%s has no rows left", folder)
                rows.drop(self.partition_by).limit(0).write.parquet(
                    folder, mode="overwrite"
                )

    def _balanced(
        self, rows: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        rows = schemas.cast_to_schema(rows, self.schema)
        is_multi_partition = partitions is None or len(partitions) > 1
        return (
            rows.hint("rebalance", self.partition_by)
            if self.rebalance and is_multi_partition
            else rows
        )

    def _open(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*folders).select(self.schema.names)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_by}={partition}"

    def _is_in(self, partitions: Partitions) -> Column:
        data_type = self.schema[self.partition_by].dataType.simpleString()
        literals = [
            f"CAST('{value}' AS {data_type})"
            for value in sorted(partitions - {NULL_PARTITION})
        ]
        predicate = F.expr(f"{self.partition_by} IN ({', '.join(literals) or 'NULL'})")
        return (
            predicate | F.isnull(self.partition_by)
            if NULL_PARTITION in partitions
            else predicate
        )


def open_weekly_table(
    spark: SparkSession, path: str, columns_ddl: str, codec: str | None = None
) -> StoredTable:
    """Return the table at `path` whose schema is `columns_ddl` plus `partition_date`."""
    schema = StructType.fromDDL(f"{columns_ddl}, partition_date date")
    return StoredTable(spark, path, schema, codec=codec)


def overwrite_by_week(
    rows: DataFrame, path: str, date_col: str = "week", weeks: Iterable | None = None
) -> DataFrame:
    """Overwrite `weeks` (default: all) of the table at `path` and read those weeks back."""
    partitioned_df = with_week_partition(rows, date_col)
    table = StoredTable(rows.sparkSession, path, partitioned_df.schema)
    table.replace(partitioned_df, weeks)
    return table.read(weeks)


def append_missing_by_week(
    rows: DataFrame, path: str, date_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Append the rows whose keys are missing from the table at `path` and return the full table."""
    partitioned_df = with_week_partition(rows, date_col)
    table = StoredTable(rows.sparkSession, path, partitioned_df.schema)
    table.add_missing(partitioned_df, key_cols)
    return table.read().drop("partition_date")


def overwrite_by_key(
    rows: DataFrame, path: str, key_col: str, num_buckets: int
) -> DataFrame:
    """Overwrite the whole table at `path`, bucketed by `key_col`, and read it back."""
    bucketed_df = with_bucket(rows, key_col, num_buckets)
    table = StoredTable(rows.sparkSession, path, bucketed_df.schema, "bucket")
    table.replace(bucketed_df)
    return table.read().select(rows.columns)


def _format_partition_values(values: Iterable) -> Partitions:
    """Format dates or integers as they appear in partition directory names."""
    return {NULL_PARTITION if value is None else str(value) for value in values}
