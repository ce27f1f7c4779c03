"""A quality classifier: pooled word vectors, a two-layer network and calibrated probabilities."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from regulars.llm.batches import TokenizedTexts, to_list_array, make_text_udf
from regulars.llm.columns import text_or_empty
from regulars.llm.labelled import SampleLimit, sample_labelled_docs
from regulars.llm.learning import (
    class_prior_logits,
    optimise_adam,
    logit_gradients,
    softmax,
)
from regulars.llm.word_vectors import (
    DIMENSIONS,
    hashes_to_row_indices,
    fit_word_vectors,
)

_NUM_FEATURES = DIMENSIONS + 5
_WORD_BATCH_SIZE = 4096
# Applied as an L1 penalty on the first layer, to encourage sparsity, and as L2 on the second.
_L2_PENALTY = 0.3
_TEMPERATURE_GRID = np.geomspace(0.25, 8, 61)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled softmax."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.weights + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.layers(features)[-1] / self.temperature)[:, 1]


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: MLPClassifier

    def probability(self) -> Column:
        """Return a column with the probability that the full `text` is high quality."""

        def predict(texts):
            return pa.array(
                self.network.probabilities(
                    compute_pooled_features(texts, self.vectors.value)
                )
            )

        return make_text_udf(predict, "double")(text_or_empty())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limit: SampleLimit = SampleLimit(),
    hidden_units: int = 32,
) -> QualityModel:
    """Fit word vectors on all texts and train the classifier on a labelled sample within `limit`.

    A fifth of the sample is held out for temperature scaling. Unless both classes are present, the
    model predicts the base rate for every text.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))

    def extract_features(texts):
        values = compute_pooled_features(texts, vectors.value).ravel()
        return to_list_array(
            pa.array(values), np.arange(len(texts) + 1) * _NUM_FEATURES
        )

    examples = (
        sample_labelled_docs(docs, labels, label, limit)
        .select(
            "draw",
            "label",
            make_text_udf(extract_features, "array<double>")("text").alias("pooled"),
        )
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(
        vectors, fit_mlp(features, examples["label"].to_numpy(), hidden_units)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Set `column` to the probability that each full text is high quality, without a shuffle.

    Null and empty texts have all-zero features and so get the same score. Rows are scored
    independently, regardless of their ids and other columns. Empty input gives empty output.
    """
    return docs.withColumn(column, model.probability())


def compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the mean word vector of each text, followed by five summary statistics.

    The statistics are the norm of the mean, the mean cosine similarity of adjacent vectors, the
    fraction of distinct vectors, the fraction of distinct bigrams, and the log of the word count.
    """
    words = TokenizedTexts(texts)
    all_indices = hashes_to_row_indices(words.hashes(), len(vectors))
    features = np.zeros((len(texts), _NUM_FEATURES))
    for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if not (count := end - start):
            continue
        indices = all_indices[start:end]
        vector_sum = np.zeros(DIMENSIONS)
        cosine_sum = 0.0
        for offset in range(0, count, _WORD_BATCH_SIZE):
            chunk = vectors.take(
                indices[offset : offset + _WORD_BATCH_SIZE + 1], axis=0
            )
            vector_sum += chunk[:_WORD_BATCH_SIZE].sum(axis=0)
            cosine_sum += np.vdot(chunk[:-1], chunk[1:])
        bigrams = indices << 32 | np.roll(indices, 1)
        totals = (
            np.linalg.norm(vector_sum),
            cosine_sum,
            _count_distinct(indices),
            _count_distinct(bigrams),
        )
        features[text_idx] = (
            np.concatenate([vector_sum, totals, [count * np.log(count)]]) / count
        )
    return features


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> MLPClassifier:
    """Train on 80% of the examples and calibrate on the rest. The examples must be shuffled."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    untrained = MLPClassifier(
        centre=np.zeros(num_features),
        scale=np.ones(num_features),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        weights=np.zeros((hidden_units, 2)),
        bias=class_prior_logits(labels),
    )
    if len(np.unique(labels)) < 2:
        return untrained
    network = replace(
        untrained, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    holdout_mask = np.arange(len(labels)) % 5 == 4
    train_indices = np.flatnonzero(~holdout_mask)
    weight_decay = _L2_PENALTY / len(train_indices)

    def compute_gradients():
        batch = rng.choice(train_indices, 256)
        inputs, hidden, logits = network.layers(features[batch])
        output_grads = logit_gradients(logits, labels[batch])
        hidden_grads = output_grads @ network.weights.T * (hidden > 0)
        return (
            inputs.T @ hidden_grads + weight_decay * np.sign(network.hidden_weights),
            hidden_grads.sum(axis=0),
            hidden.T @ output_grads + weight_decay * network.weights,
            output_grads.sum(axis=0),
        )

    parameters = (
        network.hidden_weights,
        network.hidden_bias,
        network.weights,
        network.bias,
    )
    optimise_adam(parameters, compute_gradients, steps=2000, rate=0.01)
    logits = network.layers(features[holdout_mask])[-1]
    return replace(network, temperature=fit_temperature(logits, labels[holdout_mask]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that best fits the held-out labels, or 1 if there are none.

    Labels are smoothed as in Platt (1999). Otherwise a perfectly classified sample would push the
    probabilities towards 0 and 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.where(np.eye(2)[labels], 1 - smoothing, smoothing)
    log_likelihoods = [
        (targets * np.log(softmax(logits / t) + 1e-300)).sum()
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmax(log_likelihoods)])


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])
