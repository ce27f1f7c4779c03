"""A toxicity classifier on averaged subword embeddings (Joulin et al., 2017).

Each word is represented as a bag of character n-grams, so an unseen misspelling still shares most
of its vectors with the original word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import to_list_array, map_slices, make_text_udf
from regulars.llm.columns import text_or_empty
from regulars.llm.labelled import SampleLimit, sample_labelled_docs
from regulars.llm.learning import (
    class_prior_logits,
    optimise_adam,
    logit_gradients,
    softmax,
)
from regulars.sources.scratch import materialize

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 24

# Frequencies are expressed per this many words, which scales a few insults per page to about 1.
_RATE_SCALE_WORDS = 100
# Smooth each average with this many zero vectors, so one word cannot dominate a very short text.
_SMOOTHING_WORDS = 50
_WEIGHT_DECAY = 0.3
# The log odds ratio at which a subword's effective weight decay equals _WEIGHT_DECAY.
_STRONG_EFFECT = 5.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BAG_SCHEMA = "array<struct<subword: int, share: float>>"


@dataclass(frozen=True)
class PruningConfig:
    """Feature selection thresholds: only subwords that discriminate between labels get a vector.

    A subword needs a likelihood-ratio statistic of at least `min_evidence` (by default p = 0.001)
    and an odds ratio of at least `min_odds_ratio` in either direction. The top subwords are kept,
    up to `max_subwords` and `max_entries` (subword, example) pairs, which bounds training memory.
    """

    min_evidence: float = 10.83
    min_odds_ratio: float = 3.0
    max_subwords: int = 20_000
    max_entries: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the hashed `subwords`, and a linear softmax classifier over their average."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            softmax(self.logits(_Bags(_build_subword_bags(texts, self.subwords))))[:, 1]
        )

    def logits(self, bags: "_Bags") -> np.ndarray:
        # Projecting before averaging gives the same logits with only two values per subword.
        return bags.average(self.vectors @ self.weights) + self.bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limit: SampleLimit = SampleLimit(),
    pruning: PruningConfig = PruningConfig(),
    dimensions: int = 8,
) -> ToxicityModel:
    """Jointly train embeddings and classifier on a sample of labelled documents within `limit`.

    Subwords are first selected in Spark according to `pruning`. All others have the zero vector, so
    ordinary words add no noise. If none is selected, as when a class has no examples, the model
    predicts the base rate for every text.
    """
    sample = materialize(sample_labelled_docs(docs, labels, label, limit))
    subwords, effect_sizes = _select_informative_subwords(sample, pruning)
    bag = make_text_udf(partial(_build_subword_bags, subwords=subwords), _BAG_SCHEMA)(
        "text"
    )
    examples = (
        sample.select("draw", "label", bag.alias("bag")).toArrow().sort_by("draw")
    )
    bags = _Bags(examples["bag"].combine_chunks())
    return _train(
        subwords, effect_sizes, bags, examples["label"].to_numpy(), dimensions
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Set `column` to the probability that each whole text is toxic, without a shuffle.

    A null or empty text scores the same as one with no informative subwords. Rows are scored
    independently, regardless of their ids and other columns. Empty input gives empty output.
    """
    return docs.withColumn(
        column, make_text_udf(model.probabilities, "double")(text_or_empty())
    )


class _Bags:
    """A sparse document-by-subword matrix of normalised frequencies."""

    def __init__(self, bags: pa.Array):
        entries = bags.flatten()
        self._count = len(bags)
        self._owners = np.repeat(np.arange(len(bags)), bags.value_lengths())
        self._subwords, self._shares = (
            entries.field(f).to_numpy() for f in ("subword", "share")
        )

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        return self._product(subword_values, self._subwords, self._owners, self._count)

    def spread(self, doc_values: np.ndarray, subwords: int) -> np.ndarray:
        """Apply the transpose of `average`, to backpropagate gradients to the subwords."""
        return self._product(doc_values, self._owners, self._subwords, subwords)

    def _product(self, values, sources, targets, size) -> np.ndarray:
        sums = [
            np.bincount(targets, self._shares * column[sources], size)
            for column in values.T
        ]
        return np.stack(sums, axis=1)


def _train(
    subwords: np.ndarray,
    effect_sizes: np.ndarray,
    bags: _Bags,
    labels: np.ndarray,
    dimensions: int,
) -> ToxicityModel:
    """Train the model, regularising subwords with larger effects less (Wang and Manning, 2012).

    Otherwise, common subwords with a small effect would be the cheapest way to fit label noise.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (len(subwords), dimensions))
    weights = rng.normal(0, 0.3, (dimensions, 2))
    bias = class_prior_logits(labels)
    scales = (effect_sizes[:, None] / _STRONG_EFFECT) ** 2
    decay = _WEIGHT_DECAY / max(len(labels), 1)

    def build_model():
        return ToxicityModel(subwords, scales * vectors, weights, bias)

    def compute_gradients():
        logit_grads = logit_gradients(build_model().logits(bags), labels)
        subword_grads = scales * bags.spread(logit_grads, len(subwords))
        return (
            subword_grads @ weights.T + decay * vectors,
            vectors.T @ subword_grads + decay * weights,
            logit_grads.sum(axis=0),
        )

    if len(subwords):
        optimise_adam([vectors, weights, bias], compute_gradients, steps=300, rate=0.05)
    return build_model()


def _select_informative_subwords(
    sample: DataFrame, pruning: PruningConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected subwords, sorted, and their effect sizes (absolute log odds ratios)."""
    num_docs, num_positives = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    counts = (
        map_slices(
            sample,
            _count_document_frequencies,
            "subword bigint, documents bigint, positives bigint",
        )
        .groupBy("subword")
        .agg(
            F.sum("documents").alias("documents"), F.sum("positives").alias("positives")
        )
    )
    present = F.col("positives"), F.col("documents")
    absent = num_positives - F.col("positives"), num_docs - F.col("documents")
    null_log_likelihood = _log_likelihood(F.lit(num_positives), F.lit(num_docs))
    g_statistic = 2 * (
        _log_likelihood(*present) + _log_likelihood(*absent) - null_log_likelihood
    )
    odds_ratio = F.exp(F.abs(_log_odds(*present) - _log_odds(*absent)))
    candidates = (
        counts.filter(
            (g_statistic >= pruning.min_evidence)
            & (odds_ratio >= pruning.min_odds_ratio)
        )
        .withColumn("effect", F.log(odds_ratio))
        .orderBy(g_statistic.desc(), "subword")
        .take(pruning.max_subwords)
    )
    within_budget = (
        np.cumsum([row.documents for row in candidates]) <= pruning.max_entries
    )
    selected = sorted(candidates[: within_budget.sum()], key=lambda row: row.subword)
    return np.array([row.subword for row in selected], np.int64), np.array(
        [row.effect for row in selected]
    )


def _log_odds(successes: Column, trials: Column) -> Column:
    return F.log((successes + 0.5) / (trials - successes + 0.5))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_indices, subwords, _ = _subwords(batch["text"], among=slice(None))
    pairs, _ = np.unique(subwords << 32 | doc_indices, return_counts=True)
    group_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    labels = batch["label"].to_numpy().astype(np.int64)[pairs & 0xFFFFFFFF]
    return pa.record_batch(
        {
            "subword": pairs[group_starts] >> 32,
            "documents": np.diff(group_starts, append=len(pairs)),
            "positives": np.add.reduceat(labels, group_starts),
        }
    )


def _build_subword_bags(texts: pa.Array, subwords: np.ndarray) -> pa.Array:
    """Return each text's (index, normalised frequency) pairs over the sorted `subwords`."""
    doc_indices, hashes, word_counts = _subwords(texts, among=subwords)
    pairs, counts = np.unique(
        doc_indices << 32 | np.searchsorted(subwords, hashes), return_counts=True
    )
    frequencies = (
        counts * _RATE_SCALE_WORDS / (word_counts[pairs >> 32] + _SMOOTHING_WORDS)
    )
    entries = [pairs.astype(np.int32), frequencies.astype(np.float32)]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_list_array(
        pa.StructArray.from_arrays(entries, ["subword", "share"]), offsets
    )


def _subwords(texts: pa.Array, among: np.ndarray | slice) -> tuple[np.ndarray, ...]:
    """Return the text index and hash of each subword occurrence, and each text's word count.

    Only hashes in `among` are returned. Spaces mark word boundaries.
    """
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = f" {' '.join(lowered)} "
    code_points = np.maximum(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), ord(" ")
    )
    doc_indices = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
    is_word_char = code_points > ord(" ")
    word_counts = np.bincount(
        doc_indices[is_word_char[1:] & ~is_word_char[:-1]], minlength=len(texts)
    )

    bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
    bucket_mask[among] = True
    hashes = code_points * _HASH_MULTIPLIER
    in_one_word = np.ones(len(code_points) - 1, bool)
    positions, buckets = [], []
    for length in range(2, LONGEST + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length >= SHORTEST:
            in_one_word = in_one_word[:-1] & is_word_char[length - 2 : -1]
            bucket_ids = hashes >> (32 - BUCKET_BITS)
            positions.append(np.flatnonzero(in_one_word & bucket_mask[bucket_ids]))
            buckets.append(bucket_ids[positions[-1]])
    return (
        doc_indices[np.concatenate(positions)],
        np.concatenate(buckets).astype(np.int64),
        word_counts,
    )
