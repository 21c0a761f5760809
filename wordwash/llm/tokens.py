"""Tokenize texts using a ``tokenizers`` file that is accessible to every executor."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from wordwash.llm.ragged import (
    split_bytes,
    iter_with_memory_release,
    text_bytes,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-task memory limit for the cache of words and their token ids.
CACHE_BYTES = 16 << 20

_CHUNKS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Latin, Greek or Cyrillic letters, which the byte-level pattern always matches as a single word.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+\z"

# Second-to-last bytes of the UTF-8 encodings of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the default tokenizer file in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def token_count(text: Column | str, tokenizer: str | None = None) -> Column:
    """Count the tokens in a text without adding special tokens. Returns 0 for null."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TokenEncoder(path)
        for texts in iter_with_memory_release(batches):
            lengths = [ids.value_lengths() for ids in encoder.encode(texts)]
            yield pa.chunked_array(lengths, pa.int64()).combine_chunks()

    return count_tokens(text)


class TokenEncoder:
    """Encodes batches of texts within a task, producing the same ids as whole-text tokenization.

    Byte-level BPE never merges across word boundaries, so each word is encoded once and its ids are
    cached. When the cache exceeds ``cache_bytes``, the most recently added words are evicted, as
    they are the most likely to be rare. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        # Each task gets one core, regardless of how many the machine has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_word_boundaries(self._tokenizer)
        self._memo_bytes = cache_bytes
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield each text's uint32 token ids in consecutive slices, treating null as empty."""
        for chunks, chunk_offsets in map(self._cut, iter_text_slices(texts)):
            dict_encoded = chunks.dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            yield pa.LargeListArray.from_arrays(
                ids.offsets.take(chunk_offsets), ids.values
            )

    def _look_up(self, chunks: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token ids of distinct chunks, encoding and caching any cache misses."""
        while (
            len(self._known)
            and self._known.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        # Searching in this direction builds the hash table on the smaller array.
        matches = pc.index_in(self._known, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(misses.cast(pa.large_string()))]
        )
        return self._ids.take(cache_indices)

    def _cut(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_each(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        is_word = (
            pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(False)
            & self._by_word
        )
        words = chunks.filter(is_word)
        non_words = chunks.filter(~is_word)
        encoded_batches = [
            encode(texts[start : start + _CHUNKS_PER_CALL].to_numpy(False).tolist())
            for encode, texts in (
                (self._encode_words, words),
                (self._encode_texts, non_words),
            )
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return (
            pa.chunked_array(encoded_batches, _TOKEN_IDS_TYPE)
            .combine_chunks()
            .take(indices)
        )

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Apply BPE merges directly, since single words need no pre-tokenization."""
        normalize = normalizers.ByteLevel().normalize_str
        tokenized = map(
            self._tokenizer.model.tokenize,
            normalize("\n".join(words)).split(normalize("\n")),
        )
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized], _TOKEN_IDS_TYPE
        )

    def _encode_texts(self, texts: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" .,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pattern is guaranteed to start a new match.

    These are a space after non-whitespace, a period or comma after a letter a-z, and an uppercase
    letter A-Z after a period and a single newline.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    maybe_after_space = (prev <= 0x20) | (
        (prev >= 0x80) & np.isin(prev2, _WIDE_SPACE_BYTES)
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_punct = (current == ord(".")) | (current == ord(","))
    after_newline = (prev2 == ord(".")) & (prev == ord("\n"))
    is_upper = (current >= ord("A")) & (current <= ord("Z"))
    is_separator = (current == ord(" ")) & ~maybe_after_space
    return 2 + np.flatnonzero(
        is_separator | (is_punct & after_letter) | (is_upper & after_newline)
    )
