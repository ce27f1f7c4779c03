"""Suggest a cuisine tag for each outlet from the tags of outlets with similar brand names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.series import explode_range
from regulars.functions.tags import distinct_tags
from regulars.operators.joins import lookup
from regulars.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudocounts added to the denominator: a full brand match is stronger evidence than a shared word.
SMOOTHING_BY_FEATURE_KIND = {"brand": 0.5, "word": 2.0, "any": 4.0}


def suggest_tags(merchants: DataFrame) -> DataFrame:
    """Suggest for each outlet the most frequent tag among other outlets that share a name feature.

    Counts exclude the outlet's own tags, so `correct` is a leave-one-out evaluation. This can
    demote only its own k tags, so a feature's best tag is always among the top k + 1.
    """
    own_tags = F.coalesce(distinct_tags(), F.array())
    words = F.regexp_extract_all(
        F.lower(F.coalesce("brand", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    outlets = materialize(
        merchants.select("merchant_id", words.alias("words"), own_tags.alias("own"))
    )
    is_tagged = F.size("own") > 0
    features = outlets.select("merchant_id", "own", F.inline(_extract_features()))

    votes = F.col("votes") - F.array_contains("own", F.col("tag")).cast("int")
    smoothing = F.map_from_arrays(
        F.lit(list(SMOOTHING_BY_FEATURE_KIND)),
        F.lit(list(SMOOTHING_BY_FEATURE_KIND.values())),
    )[F.col("kind")]
    confidence = votes / (F.col("voters") - is_tagged.cast("int") + smoothing)
    candidate_ranks = features.withColumn("rank", explode_range(1, F.size("own") + 1))
    suggestions = (
        lookup(
            candidate_ranks,
            _rank_tags_by_feature(features),
            ["kind", "clue", "rank"],
            "inner",
        )
        .filter(votes > 0)
        .groupBy("merchant_id")
        .agg(F.min_by("tag", F.struct(-confidence, "tag")).alias("suggested_tag"))
    )
    is_correct = F.coalesce(
        F.array_contains("own", F.col("suggested_tag")), F.lit(False)
    )
    return outlets.join(suggestions, "merchant_id", "left").select(
        "merchant_id",
        is_tagged.alias("tagged"),
        "suggested_tag",
        F.when(is_tagged, is_correct).alias("correct"),
    )


def _extract_features() -> Column:
    """Build an outlet's features: its full brand name, each word, and a constant fallback."""

    def make_feature(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("clue"))

    words = F.col("words")
    brand_feature = F.when(
        F.size(words) > 0, make_feature("brand", F.array_join(words, " "))
    )
    return F.concat(
        F.array_compact(F.array(make_feature("any", F.lit("")), brand_feature)),
        F.transform(F.array_distinct(words), lambda word: make_feature("word", word)),
    )


def _rank_tags_by_feature(features: DataFrame) -> DataFrame:
    """Rank each feature's tags by `votes`, and count its tagged outlets as `voters`."""
    feature_window = Window.partitionBy("kind", "clue")
    return materialize(
        features.select("kind", "clue", F.posexplode("own").alias("position", "tag"))
        .groupBy("kind", "clue", "tag")
        .agg(
            F.count("*").alias("votes"),
            F.count_if(F.col("position") == 0).alias("voters"),
        )
        .withColumn("voters", F.sum("voters").over(feature_window))
        .withColumn(
            "rank", F.row_number().over(feature_window.orderBy(F.desc("votes"), "tag"))
        )
    )
