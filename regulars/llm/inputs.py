"""Inputs for the jobs and the pipeline: source tables, the tokenizer and the surrogate secret."""

import os

from pyspark.sql import DataFrame, SparkSession

from regulars.llm.anonymisation import derive_corpus_secret
from regulars.sources.inputs import CATALOG_PREFIX, Inputs

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Classifiers predict label 1 at or above this probability.
DEFAULT_THRESHOLD = 0.3

# Spark redacts config keys containing "secret" from its logs.
SECRET_CONF_KEY = "spark.regulars.surrogates.secret"

# Lower than Spark's 64 MB default, as each task holds several copies across the JVM and Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

_REQUIRED_COLUMNS = {
    "documents": {"doc_id", "text"},
    "labels": {"doc_id"},
    "benchmark": {"item_id", "text"},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table from `<data_dir>/<table_name>.parquet` or `catalog:<database>`.

    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if str(data_dir).startswith(CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table_name}")
    else:
        df = spark.read.parquet(Inputs(spark, data_dir).path(table_name))
    if missing_columns := _REQUIRED_COLUMNS[table_name] - set(df.columns):
        raise ValueError(
            f"table {table_name} lacks {', '.join(sorted(missing_columns))}"
        )
    return df


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path under the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILENAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def get_surrogate_secret(docs: DataFrame) -> bytes:
    """Return the secret from the session config, falling back to one derived from the corpus."""
    return docs.sparkSession.conf.get(
        SECRET_CONF_KEY, ""
    ).encode() or derive_corpus_secret(docs)
