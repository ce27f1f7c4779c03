"""Read input tables as file-based streaming sources."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.sources import files
from regulars.sources.inputs import Inputs
from regulars.sources.scratch import ScratchDirectory

FILES_PER_REPLAYED_BATCH = 4
# By default Spark skips files over a week older than the newest one, such as restored files.
UNLIMITED_FILE_AGE = "36500d"


def open_stream(
    inputs: Inputs,
    table_name: str,
    schema: StructType,
    state_dir: str,
    num_batches: int,
    max_batch_bytes: int,
) -> DataFrame:
    """Stream a table with its declared schema, in about `num_batches` batches on the first run.

    A directory is read in place, at most `max_batch_bytes` per micro-batch, and its files must have
    the declared types; files that land later are picked up by later runs. A single-file table would
    form one batch, so it is split into replay files under `state_dir` and must not change.
    """
    if num_batches < 1:
        raise ValueError(f"batches must be at least 1, got {num_batches}")
    spark = inputs.spark
    path = inputs.path(table_name)
    source_df = inputs.read(table_name, schema)
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files.is_directory(spark, path):
        bytes_per_trigger = min(
            files.estimate_size_bytes(spark.read.parquet(path)) // num_batches + 1,
            max_batch_bytes,
        )
        return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)
    replay_dir = _ensure_replay_files(
        source_df,
        f"{state_dir}/replay/{table_name}",
        num_batches * FILES_PER_REPLAYED_BATCH,
    )
    return reader.option("maxFilesPerTrigger", FILES_PER_REPLAYED_BATCH).parquet(
        replay_dir
    )


def _ensure_replay_files(rows: DataFrame, parent_dir: str, num_files: int) -> str:
    """Write the replay files once and return their directory.

    A restart must find the same files, or rows would be duplicated.
    """
    spark = rows.sparkSession
    manifest_path = f"{parent_dir}/_complete"
    # Hash the JSON, since hashing the columns directly cannot tell which of them is null.
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    row_count, checksum = rows.agg(F.count("*"), F.sum(row_hash).cast("string")).first()
    if not files.exists(spark, manifest_path):
        replay_dir = ScratchDirectory(spark, parent_dir).path
        rows.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_files)
        ).parquet(replay_dir)
        files.write_metadata(
            spark,
            manifest_path,
            {"folder": replay_dir.removeprefix(parent_dir), "checksum": checksum},
        )
    manifest = files.read_metadata(spark, manifest_path)
    if manifest["checksum"] != checksum:
        raise ValueError(
            f"the file replayed from {parent_dir} has changed; land new rows in a folder"
        )
    return parent_dir + manifest["folder"]
