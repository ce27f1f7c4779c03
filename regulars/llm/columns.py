"""Column expressions for document tables, which have at least `doc_id` and `text` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by empty strings, as all operators treat them alike."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name clashes with temporary columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a join key from the id and text hash, to disambiguate null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(ROW_KEY_TYPE)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct alongside its join `key`. Unnest with `select("doc.*")`."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("doc"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC32 modulo `num_folds` is `fold`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for about `partition_bytes` of text in each."""
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0]
    return (total_bytes or 0) // partition_bytes + 1
