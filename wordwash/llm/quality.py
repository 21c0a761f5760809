"""Compression-based quality classifier: text compresses better with its own class's dictionary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.llm.ragged import iter_with_memory_release
from wordwash.operators.execution import temporary_tables

DICTIONARY_BYTES = 256 << 10
COMPRESSION_LEVEL = 3

# Compress in frames; otherwise a long text would back-reference itself instead of the dictionary.
_FRAME_BYTES = 1024
_PASSAGE_CHARS = 512
# Short segments fill a dictionary with common words rather than with whole sentences.
_COVER_PARAMS = {"k": 16, "d": 6}
# Smooth with this many bytes of typical text, so noise doesn't dominate the score of a short text.
_PRIOR_BYTES = 32
_NUM_FOLDS = 2

Dictionaries = tuple[bytes, bytes]
"""Zstandard dictionaries trained on bad and good text, in that order."""


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and a logistic regression that maps compression savings to a probability."""

    dictionaries: tuple[Dictionaries, ...]
    typical_saving: float
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, or 0 if it is null or empty."""
        size = F.octet_length(text)
        saving = _savings_per_byte(
            _saved_bytes(text, self.dictionaries), size, self.typical_saving
        )
        probability = 1 / (1 + F.exp(-(self.slope * saving + self.intercept)))
        return F.when(size > 0, probability).otherwise(0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_passages: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``doc_id, text`` and labels ``doc_id, quality``, where 1 is good and 0 is bad.

    Samples up to ``max_documents`` per class and splits them into two folds. Each fold trains a
    dictionary pair on up to ``max_passages`` distinct passages per class. The logistic regression
    is fitted on out-of-fold compression savings, since in-fold savings would be overly optimistic.

    Null ids, invalid or conflicting labels and empty texts are ignored, and rows are deduplicated.
    Without examples of both classes, the model always predicts the smoothed fraction of good labels.
    """
    with temporary_tables(docs.sparkSession) as materialize_temp:
        sample = materialize_temp(
            _sample_labelled_documents(docs, labels, max_documents, seed)
        )
        passages = materialize_temp(_extract_passages(sample))
        dictionary_pairs = tuple(
            _train_dictionary_pair(passages, fold, max_passages)
            for fold in range(_NUM_FOLDS)
        )
        out_of_fold_rows = [
            sample.filter(F.col("fold") != fold)
            .select(_saved_bytes("text", [pair]), F.octet_length("text"), "quality")
            .collect()
            for fold, pair in enumerate(dictionary_pairs)
        ]
    bytes_saved, sizes, is_good = (
        np.array(sorted(sum(out_of_fold_rows, [])), float).reshape(-1, 3).T
    )
    if len(set(is_good)) < 2:
        odds = (is_good.sum() + 1) / ((1 - is_good).sum() + 1)
        return QualityModel(dictionary_pairs, 0.0, 0.0, float(np.log(odds)))
    typical_saving = float(np.median(bytes_saved / sizes))
    return QualityModel(
        dictionary_pairs,
        typical_saving,
        *_calibrate(_savings_per_byte(bytes_saved, sizes, typical_saving), is_good),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Only ``text`` is read, so identical texts get identical scores. No shuffle is required.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(model.score("text") >= threshold)


def _savings_per_byte(bytes_saved, size, typical_saving: float):
    """Return the smoothed compression savings per input byte. Accepts columns or arrays."""
    return (bytes_saved + _PRIOR_BYTES * typical_saving) / (size + _PRIOR_BYTES)


def _saved_bytes(
    text: Column | str, dictionary_pairs: Sequence[Dictionaries]
) -> Column:
    """Return the bytes saved by the good dictionary versus the bad one, averaged over all pairs."""

    @F.arrow_udf("double")
    def saved_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            [_create_compressor(dictionary).compress for dictionary in pair]
            for pair in dictionary_pairs
        ]

        def compute_savings(data: bytes) -> float:
            frames = (
                data[offset : offset + _FRAME_BYTES]
                for offset in range(0, len(data), _FRAME_BYTES)
            )
            total_saved = sum(
                len(compress_bad(frame)) - len(compress_good(frame))
                for frame in frames
                for compress_bad, compress_good in compressors
            )
            return total_saved / len(compressors)

        for texts in iter_with_memory_release(batches):
            encoded = texts.cast(pa.large_binary())
            yield pa.array(
                [compute_savings(data.as_py() or b"") for data in encoded], pa.float64()
            )

    return saved_bytes(text)


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Return ``text, quality, fold`` for the documents with the lowest id hashes in each class."""
    labelled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(str(seed)), "doc_id"), "doc_id")
    )
    sample = [
        (row.doc_id, quality, i % _NUM_FOLDS)
        for quality in (0, 1)
        for i, row in enumerate(
            labelled.filter(f"quality = {quality}").take(max_documents)
        )
    ]
    columns = list(np.array(sample, np.int64).reshape(-1, 3).T)
    sample = docs.sparkSession.createDataFrame(
        pa.table(columns, ["doc_id", "quality", "fold"])
    )
    texts = docs.select("doc_id", "text").filter(F.col("text") != "")
    return texts.join(F.broadcast(sample), "doc_id").distinct().drop("doc_id")


def _extract_passages(sample: DataFrame) -> DataFrame:
    """Split lines into passages, deduplicated so that boilerplate doesn't fill the dictionary."""
    passages = F.regexp_extract_all("text", F.lit(rf"[^\n]{{1,{_PASSAGE_CHARS}}}"), 0)
    return sample.select(
        "fold", "quality", F.explode(passages).alias("passage")
    ).distinct()


def _train_dictionary_pair(
    passages: DataFrame, fold: int, max_passages: int
) -> Dictionaries:
    def train(quality: int) -> bytes:
        class_passages = passages.filter(
            (F.col("fold") == fold) & (F.col("quality") == quality)
        )
        # Sample first so that each task doesn't send its own top max_passages rows.
        fraction = min(1.0, 1.2 * max_passages / max(class_passages.count(), 1))
        uniform_hash = F.shiftrightunsigned(F.xxhash64("passage"), 11) / (1 << 53)
        sample = (
            class_passages.filter(uniform_hash < fraction)
            .orderBy(uniform_hash)
            .select(F.col("passage").cast("binary"))
        )
        return _train_dictionary(
            [bytes(row.passage) for row in sample.take(max_passages)]
        )

    return train(0), train(1)


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, level=COMPRESSION_LEVEL, **_COVER_PARAMS
        )
        return dictionary.as_bytes()
    except zstandard.ZstdError:
        # With too few samples to train on, fall back to using them as a raw content dictionary.
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def _calibrate(savings: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with step halving; return slope and intercept.

    A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    """
    scale = savings.std() or 1.0
    features = np.column_stack([savings / scale, np.ones(len(savings))])
    l2_penalty = 0.01

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - is_good * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(2)
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - is_good) + l2_penalty * weights
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return float(weights[0] / scale), float(weights[1])
        weights -= step
