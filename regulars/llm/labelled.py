"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.columns import select_id_and_text
from regulars.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int = 20_000
    text_bytes: int = 48 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> DataFrame:
    """Sample full texts with their 0/1 `label`, selected deterministically by the hash `draw`.

    Documents with a null id, a null label or conflicting labels are treated as unlabelled. Rows
    are deduplicated, and any text that exceeds the byte limit on its own is skipped.
    """
    binary_label = (F.col(label_col).cast("int") != 0).cast("int")
    consistent_labels = (
        labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min(binary_label).alias("label"), F.max(binary_label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    texts = select_id_and_text(docs).withColumn("draw", F.xxhash64("doc_id", "text"))
    # The window is unpartitioned, but it only processes the sizes of at most `limit.rows` rows.
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    sampled_keys = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= limit.text_bytes)
        .distinct()
        .join(consistent_labels, "doc_id")
        .orderBy("draw")
        .limit(limit.rows)
        .select("draw", "label", cumulative_bytes.alias("bytes_so_far"))
        .filter(F.col("bytes_so_far") <= limit.text_bytes)
    )
    sample = texts.join(F.broadcast(materialize(sampled_keys)), "draw")
    return sample.select("draw", "text", "label").distinct()
