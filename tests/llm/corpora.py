"""Small test corpora. All text defined here is synthetic."""

import random
import re
import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "key doc row group count draw label words score shard fingerprint start salt new".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def load_sample_rows(data_dir: str) -> list[tuple]:
    """Load the sample documents as (doc_id, text) tuples."""
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    return list(zip(docs.doc_id, docs.text))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, very long text, and duplicate ids and rows."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two  WORDS"),
        (6, "no\xa0break \x00 nul \x1c İÉ é \U0001f600 <|endoftext|> 漢字"),
        (7, "x" * 3000),
        (8, generate_text(2, 90_000, 10**6)),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, generate_text(3, 50)),
        (None, generate_text(4, 70)),
        (None, None),
        (-(2**63), generate_text(5, 40)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with a null `lang` and colliding columns."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    extra_columns = {"lang": F.lit(None).cast("string")} | {
        name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES
    }
    return docs.withColumns(extra_columns)
