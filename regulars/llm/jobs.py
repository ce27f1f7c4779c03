"""Jobs that each apply one operator to the `documents` table in a directory or database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import (
    anonymisation,
    decontamination,
    language_model,
    packing,
    quality,
    repeats,
    rules,
    sharding,
    simhash,
    toxicity,
)
from regulars.llm.columns import select_id_and_text, in_fold
from regulars.llm.decontamination import MatchConfig
from regulars.llm.inputs import (
    EOS_TOKEN_ID,
    DEFAULT_THRESHOLD,
    get_default_tokenizer_path,
    read_table,
    get_surrogate_secret,
)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = "",
    capacity: int = 2048
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file or get_default_tokenizer_path(), EOS_TOKEN_ID, capacity
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove repeated spans and return each document's word counts and remaining text's hash."""
    deduplicated = repeats.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def shard_manifest(spark: SparkSession, data_dir: str, *, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out to `shards + 1`."""
    entries = select_id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = sharding.rendezvous_shard(F.col("doc_id"), [1] * (shards + 1))
    return sharding.assign_shards(entries, [1] * shards).withColumn(
        "grown_shard", scaled_out_shard
    )


def rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50
) -> DataFrame:
    """Evaluate each document against two fixed rules and the rules learned from quality labels."""
    docs = read_table(spark, data_dir, "documents")
    learned_rules = rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    return rules.apply_rules(docs, learned_rules).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("rejected_by").isNull()).alias("kept"),
        "rejected_by",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out, threshold)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_leaks(docs, benchmark, matching).select(
        "doc.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
        "leaks",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 2
) -> DataFrame:
    """Score each document with an n-gram model fitted on the corpus, holding out 20% of it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = language_model.fit_language_model(docs.filter(~held_out), order)
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shape.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def anonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and surrogate positions."""
    docs = read_table(spark, data_dir, "documents")
    return anonymisation.anonymise(docs, get_surrogate_secret(docs), "entities").select(
        "doc_id",
        "text",
        F.size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
