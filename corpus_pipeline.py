"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input location. All stages
except the last preserve their input columns.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import inputs
from regulars.llm.anonymisation import anonymise
from regulars.llm.columns import in_fold
from regulars.llm.decontamination import drop_contaminated
from regulars.llm.packing import pack_documents
from regulars.llm.quality import fit_quality
from regulars.llm.simhash import drop_near_duplicates
from regulars.session import build_session
from regulars.sources import files, scratch
from regulars.sources.progress import pin_settings
from regulars.sources.stored import resolve_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using the same classifier as `quality_scores`."""
    labels = inputs.read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return docs.filter(
        fit_quality(docs, labels).probability() >= inputs.DEFAULT_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, inputs.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` if the column exists."""
    anonymised_df = anonymise(docs, inputs.get_surrogate_secret(docs))
    if "n_chars" not in docs.columns:
        return anonymised_df
    return anonymised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, adding a checksum of each chunk's token ids."""
    packed_df = pack_documents(
        docs, inputs.get_default_tokenizer_path(), inputs.EOS_TOKEN_ID
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is written as Parquet under the stage's name, in `out_dir` or, by default,
    the shared scratch directory. An interrupted run resumes after the last stage in `out_dir`.
    """
    docs = inputs.read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_dir(spark, out_dir)
    pin_settings(spark, output_dir, str(sf_dir))
    for name, stage in STAGES:
        if not files.exists(spark, f"{output_dir}/{name}"):
            staging_path = f"{output_dir}/_{name}-{uuid.uuid4().hex}"
            with scratch.scope():
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir)
