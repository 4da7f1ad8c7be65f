"""Quality classifier built from pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.llm.batches import to_binary_array, flat_bytes, share
from idlemast.llm.frames import expand_struct
from idlemast.llm.networks import TwoLayerNetwork, optimize_with_adam, sigmoid
from idlemast.llm.word_vectors import SUMMARY_FEATURES, fit_word_vectors, pool
from idlemast.operators.keyed import first_per_group

_BATCH_ROWS = 128
_WEIGHT_DECAY = 2e-3
# Scale down the many pooled vector components so they don't dominate the few summary features on small samples.
_COMPONENT_DAMPING = 4
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Unless training saw both labels, ``network`` is None and all texts score ``base_rate``."""

    word_vectors: np.ndarray
    base_rate: float
    network: TwoLayerNetwork | None = None
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        features = (pool(self.word_vectors, texts) - self.center) / self.scale
        # Round off floating-point noise that depends on a row's position in its batch.
        return sigmoid(self.network.logits(features) / self.temperature).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    hidden_size: int = 32,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict ``label_col`` in ``labels`` from the document ``text``, joined on ``doc_id``.

    Word vectors are fitted on all of ``docs``. The network uses at most ``max_examples`` labelled documents, sampled by
    ID hash, of which 20% are held out to calibrate the temperature. Labels other than 0 and 1, null IDs and IDs with
    no matching document are ignored. A duplicate ID counts once, with the mean of its labels.
    """
    word_vectors = fit_word_vectors(docs, seed=seed)
    features, targets = _sample_training_examples(
        docs, labels, label_col, word_vectors, max_examples, seed
    )
    base_rate = float((targets.sum() + 1) / (len(targets) + 2))
    if len(np.unique(targets)) < 2:
        return QualityModel(word_vectors, base_rate)

    center = features.mean(0)
    scale = features.std(0) + 1e-3
    scale[: -len(SUMMARY_FEATURES)] *= _COMPONENT_DAMPING
    features = (features - center) / scale
    n_calibration = int(len(targets) * _CALIBRATION_FRACTION)
    rng = np.random.default_rng(seed)
    network = TwoLayerNetwork(features.shape[1], hidden_size, rng)

    def compute_batch_gradients() -> dict[str, np.ndarray]:
        batch_indices = rng.integers(n_calibration, len(targets), _BATCH_ROWS)
        return network.gradients(
            features[batch_indices], targets[batch_indices], _WEIGHT_DECAY
        )

    optimize_with_adam(network.weights, compute_batch_gradients, steps, rate=0.01)
    temperature = fit_temperature(
        network.logits(features[:n_calibration]), targets[:n_calibration]
    )
    return QualityModel(word_vectors, base_rate, network, center, scale, temperature)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on ``text``, which is never truncated. A null text is treated as empty. Rows are scored
    independently, including duplicates, and empty input gives empty output. Existing ``score`` and ``predicted``
    columns are overwritten. No shuffle is required.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("struct<score: double, predicted: int>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.probabilities(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    return expand_struct(docs, predict("text"))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimizes cross-entropy, or 1 for empty input.

    Labels are Laplace-smoothed, as if each class had one extra example, so that a perfectly classified sample doesn't
    produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    candidates = np.geomspace(0.05, 20, 241)
    losses = [
        np.mean(np.logaddexp(0, logits / value) - smoothed_labels * logits / value)
        for value in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    word_vectors: np.ndarray,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of at most ``max_examples`` documents, in a reproducible random order."""
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("float").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").cast("float").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    broadcast_vectors = share(docs.sparkSession, word_vectors)
    n_features = 2 * word_vectors.shape[1] + len(SUMMARY_FEATURES)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            pool(broadcast_vectors.value, texts).astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = labelled.select(
        "doc_id", "draw", "label", extract_features("text").alias("features")
    )
    sample = (
        first_per_group(featurized, ["doc_id"], ["features"]).toArrow().sort_by("draw")
    )
    features, _ = flat_bytes(sample["features"].combine_chunks())
    return features.view(np.float32).reshape(-1, n_features), sample["label"].to_numpy()
