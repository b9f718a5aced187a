"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling 2018).

Each document is a bag of passages, and only the bag has a label. A learned layer encodes each passage, gated
attention assigns the passage weights, and the weighted mean is scored. A short low-quality section can therefore
determine the score of a long text. Feature extraction and scoring run on Spark; the small network is trained on a
bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Rows, written
from ledgerloom.llm.labels import sample_labelled_docs
from ledgerloom.llm.passages import NUM_FEATURES, extract_passage_features
from ledgerloom.llm.texts import TextBuffer, make_text_udf

ENCODER_DIM = 32
ATTENTION_DIM = 16
BAGS_PER_STEP = 32
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.0005


class NetworkParams(NamedTuple):
    """Network weights, or arrays of the same shapes such as gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> NetworkParams:
        """Initialise random weights such that every bag scores ``prior``."""
        shapes = [
            (NUM_FEATURES, ENCODER_DIM),
            (ENCODER_DIM,),
            (ENCODER_DIM, ATTENTION_DIM),
            (ENCODER_DIM, ATTENTION_DIM),
            (ATTENTION_DIM,),
        ]
        weights = [rng.normal(0, 0.5 / np.sqrt(shape[0]), shape) for shape in shapes]
        return cls(*weights, np.zeros(ENCODER_DIM), np.log([prior / (1 - prior)]))


class ForwardPass:
    """A forward pass over a batch of non-empty bags."""

    def __init__(
        self, network: NetworkParams, passages: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.network = network
        self.passages = passages
        self.bag = arrays.row_indices(offsets)
        self.encoded = np.tanh(passages @ network.encoder + network.encoder_bias)
        self.content = np.tanh(self.encoded @ network.content)
        self.gate = arrays.sigmoid(self.encoded @ network.gate)
        attention_logits = (self.content * self.gate) @ network.attention
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets[:-1])[self.bag]
        )
        self.weights = exp_logits / np.add.reduceat(exp_logits, offsets[:-1])[self.bag]
        self.pooled = np.add.reduceat(
            self.weights[:, None] * self.encoded, offsets[:-1]
        )
        self.scores = arrays.sigmoid(self.pooled @ network.output + network.output_bias)

    def gradient(self, labels: np.ndarray) -> NetworkParams:
        """Compute the gradient of the mean cross-entropy loss."""
        network = self.network
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self.bag] * self.weights
        grad_logits = weighted_error * (
            (self.encoded - self.pooled[self.bag]) @ network.output
        )
        grad_gated = np.outer(grad_logits, network.attention)
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            np.outer(weighted_error, network.output)
            + grad_content @ network.content.T
            + grad_gate @ network.gate.T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return NetworkParams(
            self.passages.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            self.encoded.T @ grad_content,
            self.encoded.T @ grad_gate,
            grad_logits @ (self.content * self.gate),
            error @ self.pooled,
            error.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionClassifier:
    """A trained network, with the centre and scale used to standardise its inputs."""

    network: NetworkParams
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 8_000,
        max_passages: int = 100_000,
        steps: int = 1_000,
        seed: int = 0,
    ) -> AttentionClassifier:
        """Train a classifier to predict the 0/1 column ``label_col`` of ``labels`` from text alone.

        The training set is a random sample of whole documents, capped at ``max_documents`` and at ``max_passages``
        in total. If the sample is empty, every text that contains words scores 0.5.
        """
        bags = _collect_training_bags(
            sample_labelled_docs(docs, labels, label_col, max_documents),
            max_documents,
            max_passages,
        )
        data, offsets = arrays.from_binary_array(bags["passages"].combine_chunks())
        passages = data.view(np.float16).reshape(-1, NUM_FEATURES)
        offsets = offsets // (2 * NUM_FEATURES)
        targets = bags["label"].to_numpy()
        rng = np.random.default_rng(seed)
        network = NetworkParams.initial(rng, (targets.sum() + 1) / (len(targets) + 2))
        if not len(targets):
            return cls(network, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))

        model = cls(
            network,
            passages.mean(axis=0, dtype=np.float64),
            passages.std(axis=0, dtype=np.float32) + 0.1,
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(targets), size=BAGS_PER_STEP)
            sizes = offsets[batch + 1] - offsets[batch]
            forward = model._evaluate(
                passages[arrays.concat_ranges(offsets[batch], sizes)],
                arrays.counts_to_bounds(sizes),
            )
            # Adam (Kingma and Ba 2015), with the learning rate decaying linearly to zero.
            step_size = (
                LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, grad, m, v in zip(
                network,
                forward.gradient(targets[batch]),
                first_moments,
                second_moments,
                strict=True,
            ):
                grad = grad + WEIGHT_DECAY * weights
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``attention`` (the weight of each passage).

        A text without words has no passages and scores 0. See the package documentation for other edge cases.
        """
        rows = Rows(docs)
        scored_df = rows.frame.withColumn("result", self._result(rows.text))
        return rows.restore(
            scored_df, score=col("result.score"), attention=col("result.attention")
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``."""
        rows = Rows(docs)
        return rows.restore(
            rows.frame.where(self._result(rows.text)["score"] >= threshold)
        )

    def _evaluate(self, passages: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        return ForwardPass(self.network, (passages - self.centre) / self.scale, offsets)

    def _result(self, text: Column) -> Column:
        def score_batch(texts: TextBuffer) -> pa.StructArray:
            passages, offsets = extract_passage_features(texts)
            forward = self._evaluate(passages, np.unique(offsets))
            scores = np.zeros(len(texts))
            # Round off floating-point noise that depends on a row's position in the matrix products.
            scores[np.diff(offsets) > 0] = forward.scores.round(9)
            attention = arrays.to_list_array(
                forward.weights.astype(np.float32), offsets
            )
            return pa.StructArray.from_arrays(
                [scores, attention], ["score", "attention"]
            )

        return make_text_udf(score_batch, "score double, attention array<float>")(text)


def _collect_training_bags(
    sample_df: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    def extract_features(texts: TextBuffer) -> pa.BinaryArray:
        passages, offsets = extract_passage_features(texts)
        return arrays.to_binary_array(
            passages.astype(np.float16), offsets * NUM_FEATURES
        )

    features_df = sample_df.select(
        "draw",
        "label",
        make_text_udf(extract_features, "binary")("text").alias("passages"),
    )
    materialised_df = written(
        features_df.withColumn("size", length("passages") / (2 * NUM_FEATURES)),
        "training-passages",
    )
    bags_df = materialised_df.where(col("size").between(1, max_passages)).distinct()
    sizes = (
        bags_df.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    )
    num_bags = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_passages, "right")
    )
    draw_cutoff = sizes["draw"][num_bags - 1].as_py() if num_bags else None
    return bags_df.where(col("draw") <= draw_cutoff).toArrow().sort_by("draw")
