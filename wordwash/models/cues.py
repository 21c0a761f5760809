"""Token features for the tagger: the word, its suffixes and casing, and neighbouring words.

Runs on Arrow batches within tasks. Word features are extracted once per distinct word in a batch.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES_PER_WORD = 12

# Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS_PER_STEP = 1 << 22


def hash_features(texts: pa.ListArray, hash_bits: int) -> np.ndarray:
    """Hash tokenized texts into a features x tokens matrix of ``hash_bits``-bit bucket indices."""
    words = pc.dictionary_encode(texts.flatten().fill_null(""))
    form, casing, suffix1, suffix2, suffix3 = (
        feature[words.indices.to_numpy()]
        for feature in _extract_word_features(words.dictionary)
    )
    text_ids = pc.list_parent_indices(texts).to_numpy()

    def shift_feature(feature: np.ndarray, offset: int) -> np.ndarray:
        indices = np.arange(len(text_ids)) + offset
        clipped = indices.clip(0, len(text_ids) - 1)
        return np.where(
            (indices == clipped) & (text_ids[clipped] == text_ids),
            feature[clipped],
            np.uint64(0),
        )

    prev_form = shift_feature(form, -1)
    features = [
        [form],
        [form, casing],
        [suffix2],
        [suffix3],
        [suffix1, casing],
        [casing, prev_form == 0],
        [prev_form],
        [prev_form, suffix2],
        [shift_feature(suffix2, -1)],
        [shift_feature(form, -2)],
        [shift_feature(form, 1)],
        [shift_feature(suffix2, 1)],
    ]
    return np.stack(
        [_bucket(index, parts, hash_bits) for index, parts in enumerate(features)]
    )


def hash_features_per_word(texts: pa.ListArray, hash_bits: int) -> pa.ListArray:
    """Return the list of :func:`hash_features` buckets for each word in tokenized texts."""
    buckets = hash_features(texts, hash_bits)
    offsets = np.arange(buckets.shape[1] + 1, dtype=np.int32) * len(buckets)
    return _regroup_by_text(pa.ListArray.from_arrays(offsets, buckets.T.ravel()), texts)


def predict_best_tags(
    texts: pa.ListArray,
    hash_bits: int,
    tags: pa.Table,
    used_buckets: np.ndarray,
    evidence: pa.ListArray,
) -> pa.ListArray:
    """Predict the highest-scoring tag from ``tag, prior`` for each word in tokenized texts.

    ``evidence`` lists the observed tags as ``number, weight`` for each of ``used_buckets``, plus a
    final fallback entry for all other buckets. Ties go to the earlier tag.
    """
    buckets = hash_features(texts, hash_bits)
    priors = tags["prior"].to_numpy()
    predictions = np.empty(buckets.shape[1], dtype=np.int32)
    batch_size = max(1, _WEIGHTS_PER_STEP // (len(buckets) * len(tags)))
    for start in range(0, len(predictions), batch_size):
        batch = slice(start, start + batch_size)
        codes, distinct_buckets = pd.factorize(buckets[:, batch].ravel())
        positions = np.searchsorted(used_buckets, distinct_buckets)
        is_used = used_buckets.take(positions, mode="clip") == distinct_buckets
        sparse_weights = evidence.take(np.where(is_used, positions, len(used_buckets)))
        tag_ids, weights = (
            values.to_numpy() for values in sparse_weights.flatten().flatten()
        )
        dense_weights = np.zeros((len(distinct_buckets), len(tags)), dtype=np.int32)
        dense_weights[sparse_weights.value_parent_indices().to_numpy(), tag_ids] = (
            weights
        )
        scores = sum(
            dense_weights.take(feature, axis=0)
            for feature in codes.reshape(len(buckets), -1)
        )
        predictions[batch] = (scores + priors).argmax(axis=1)
    return _regroup_by_text(tags["tag"].combine_chunks().take(predictions), texts)


def most_voted(texts: pa.Array) -> pa.Array:
    """Like :func:`predict_best_tags`, but each word is given as a ``tag, prior, weight`` list."""
    words = texts.flatten()
    votes = pa.Table.from_struct_array(words.flatten())
    votes = votes.append_column("word", words.value_parent_indices())
    sums = votes.group_by(["word", "tag", "prior"]).aggregate([("weight", "sum")])
    sort_keys = [("word", "ascending"), ("score", "descending"), ("tag", "ascending")]
    ranked = sums.append_column(
        "score", pc.add(sums["weight_sum"], sums["prior"])
    ).sort_by(sort_keys)
    top_indices = np.searchsorted(ranked["word"].to_numpy(), np.arange(len(words)))
    return _regroup_by_text(ranked["tag"].take(top_indices).combine_chunks(), texts)


def _extract_word_features(words: pa.Array) -> list[np.ndarray]:
    """Encode each word's normalized form, casing and 1- to 3-character suffixes as integers."""
    stripped = pc.replace_substring_regex(words, r"[^\pL\pN]", "")
    form = pc.utf8_lower(stripped)
    is_lower, is_upper = (
        pc.equal(stripped, cased).cast("uint64")
        for cased in (form, pc.utf8_upper(stripped))
    )
    suffixes = (pc.utf8_slice_codeunits(form, -length) for length in (1, 2, 3))
    return [
        _hash_strings(form),
        2 * is_lower.to_numpy() + is_upper.to_numpy(),
        *map(_hash_strings, suffixes),
    ]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def _bucket(feature_index: int, parts: list[np.ndarray], hash_bits: int) -> np.ndarray:
    hashes = (
        np.full(len(parts[0]), feature_index + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    )
    for part in parts:
        hashes = (hashes ^ part) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - hash_bits)).astype(np.int32)


def _regroup_by_text(word_values: pa.Array, texts: pa.ListArray) -> pa.ListArray:
    end_offsets = np.cumsum(texts.value_lengths().fill_null(0).to_numpy())
    offsets = np.concatenate([[0], end_offsets]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, word_values, mask=texts.is_null())
