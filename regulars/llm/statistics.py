"""Per-document text statistics, computed with built-in Spark functions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.columns import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row as a `doc` struct plus these counts, which are 0 for a null or empty text.

    - `n_words` and `word_chars`: words, and the code points in them
    - `n_symbols`, `n_capitals` and `n_non_letters`: characters of each class within words
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text
    """
    text = text_or_empty()
    tokenized_df = docs.select(
        F.struct("*").alias("doc"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumns(
        {"chars": F.concat_ws("", "words"), "windows": _sorted_trigrams(F.col("words"))}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": F.regexp_count("chars", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("chars", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("chars", F.lit(r"\P{L}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
    }
    # The generator blocks predicate pushdown, which would re-tokenize the text for each use of a count.
    stats_struct = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    return tokenized_df.select("doc", F.inline(F.array(stats_struct)))


def _slice_from(values: Column, start: int, num_dropped: int) -> Column:
    """Return a slice from the 1-based index `start` that is `num_dropped` shorter than the array."""
    return F.slice(values, start, F.greatest(F.size(values) - num_dropped, F.lit(0)))


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams with their positions, sorted so equal ones are adjacent. The hash speeds this up."""
    trigrams = F.arrays_zip(
        *(_slice_from(words, i + 1, 2).alias(name) for i, name in enumerate("abc"))
    )

    def to_sortable_struct(trigram: Column, position: Column) -> Column:
        hashed = F.xxhash64(trigram["a"], trigram["b"], trigram["c"])
        return F.struct(
            hashed.alias("hash"), trigram.alias("words"), position.alias("place")
        )

    return F.sort_array(F.transform(trigrams, to_sortable_struct))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    adjacent_pairs = F.arrays_zip(
        _slice_from(trigrams, 1, 1).alias("a"), _slice_from(trigrams, 2, 1).alias("b")
    )
    duplicate_pairs = F.filter(
        adjacent_pairs, lambda pair: pair["a"]["words"] == pair["b"]["words"]
    )
    covered_positions = F.transform(
        duplicate_pairs,
        lambda pair: F.array(
            *(pair[side]["place"] + i for side in "ab" for i in range(3))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
