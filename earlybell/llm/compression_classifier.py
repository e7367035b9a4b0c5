"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on good texts and one on bad. The difference between a text's two compressed sizes,
normalized by its length, is converted to a probability by Platt scaling (Platt, Probabilistic Outputs for Support
Vector Machines, 1999), which is fitted on out-of-fold differences for labelled texts. Training uses a
size-bounded sample; scoring is a single pass over all texts with no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from earlybell.llm.batches import map_slices
from earlybell.llm.columns import text_or_empty
from earlybell.operators.rows import union_by_name
from earlybell.storage.workspace import materialize

BAD, GOOD = 0, 1

# Maximum number of documents and bytes of text sampled per label.
SAMPLE_ROWS, SAMPLE_BYTES = 2_000, 8 << 20

DICTIONARY_BYTES = 112 << 10
LEVEL = 3

# Texts are compressed in blocks of this size. Otherwise a long text would soon serve as its own dictionary.
BLOCK_BYTES = 512

# Number of cross-validation folds. Each sampled text is compressed with dictionaries trained on the other folds.
_FOLDS = 5


@dataclass(frozen=True)
class CompressionModel:
    """Two compression dictionaries of at most ``DICTIONARY_BYTES`` each, and the Platt scaling parameters."""

    good: bytes = field(repr=False)
    bad: bytes = field(repr=False)
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per input byte by compressing each text with the good dictionary instead of the bad."""
        good_sizes = _compressed_sizes(self.good, texts)
        bad_sizes = _compressed_sizes(self.bad, texts)
        return (bad_sizes - good_sizes) / [max(len(text), 1) for text in texts]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return _logistic(self.slope * self.differences(texts) + self.intercept)


def fit_compression_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> CompressionModel:
    """Fit a model on ``labels`` (``doc_id``, ``label`` 1 for good or 0 for bad) and those documents' full text.

    Null, conflicting and unmatched labels are ignored, and duplicate labels count once.
    If a class has no examples, every text gets the same score: the smoothed fraction of good examples (0.5 with no data).
    """
    is_valid_label = col("label").isin(BAD, GOOD)
    mean_labels = (
        labels.filter(is_valid_label).groupBy("doc_id").agg(avg("label").alias("label"))
    )
    valid_labels = materialize(
        mean_labels.filter(is_valid_label).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample = sorted(
        _sample(documents, valid_labels, sample_rows, sample_bytes).collect()
    )
    texts = [bytes(row.text) for row in sample]
    is_good = np.array([row.label == GOOD for row in sample], bool)

    folds = np.array([zlib.crc32(text) % _FOLDS for text in texts])
    differences = np.zeros(len(texts))
    for fold in np.unique(folds) if 0 < is_good.sum() < len(texts) else ():
        held_out = np.flatnonzero(folds == fold)
        differences[held_out] = _build_dictionaries(
            texts, is_good, folds != fold
        ).differences([texts[i] for i in held_out])
    # Reweight the sample, since its class proportions may differ from those of the full table.
    weights = np.array([class_counts[row.label] for row in sample]) / np.where(
        is_good, is_good.sum(), (~is_good).sum()
    )
    slope, intercept = _calibrate(
        differences, is_good, weights * len(weights) / max(weights.sum(), 1)
    )
    return replace(
        _build_dictionaries(texts, is_good, np.ones(len(texts), bool)),
        slope=slope,
        intercept=intercept,
    )


def score_quality(
    documents: DataFrame, model: CompressionModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, computed from the text only, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or empty text compresses equally with both dictionaries, so it is scored with a size difference of 0.
    Long texts are not truncated, duplicate rows get the same score, and other columns may be null. Existing
    columns with the output names are overwritten, and empty input produces an empty result.
    """
    score = map_slices(
        lambda texts: pa.array(model.scores(texts.to_pylist())),
        text_or_empty().cast("binary"),
        "double",
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the documents with the smallest id hashes, up to ``max_rows`` and ``max_bytes`` per label."""
    hashed = labels.withColumn("draw", xxhash64("doc_id"))
    sampled = union_by_name(
        hashed.filter(col("label") == label).orderBy("draw").limit(max_rows)
        for label in (BAD, GOOD)
    )
    texts = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(broadcast(sampled), "doc_id")
    deduplicated = (
        texts.filter(length("text") <= max_bytes)
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    return deduplicated.withColumn("bytes_so_far", cumulative_bytes).filter(
        col("bytes_so_far") <= max_bytes
    )


def _build_dictionaries(
    texts: Sequence[bytes], is_good: np.ndarray, train_mask: np.ndarray
) -> CompressionModel:
    def train_dictionary(mask: np.ndarray) -> bytes:
        examples = list(dict.fromkeys(texts[i] for i in np.flatnonzero(mask)))
        try:
            return zstandard.train_dictionary(
                DICTIONARY_BYTES, examples, k=256, d=8, level=LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Too few examples to train on, so fall back to using them as a raw content dictionary.
            return b"".join(examples)[-DICTIONARY_BYTES:]

    return CompressionModel(
        train_dictionary(train_mask & is_good), train_dictionary(train_mask & ~is_good)
    )


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )

    def compressed_size(text: bytes) -> int:
        blocks = (
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        )
        return sum(map(len, map(compressor.compress, blocks)))

    return np.fromiter(map(compressed_size, texts), float)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    differences: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps both finite if the classes are separable."""
    targets = np.where(
        is_good, 1 - 1 / (weights[is_good].sum() + 2), 1 / (weights[~is_good].sum() + 2)
    )
    features = np.column_stack([differences, np.ones(len(differences))])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(100):
        scores = _logistic(features @ params)
        hessian = features.T * (weights * scores * (1 - scores)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - scores)))[0]
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.allclose(step, 0):
            break
    return params[0].item(), params[1].item()
