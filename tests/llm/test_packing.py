import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import prose, create_texts_df, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from wordwash.llm import assemble_sequences, cut_pieces, pack, queries, ragged
from wordwash.llm.bins import best_fit_decreasing, lower_bound
from wordwash.llm.tokens import TokenEncoder, token_count, tokenizer_path

PIECE_SCHEMA = "doc_id long, piece int, length long"
TOKENIZER = Tokenizer.from_file(tokenizer_path())
ENCODER = TokenEncoder(tokenizer_path())

# Fragments that exercise the different split boundaries of the byte-level pre-tokenizer regex.
FRAGMENTS = [*"as.,'1é字 \n\t\x1c\x85\xa0  　", "  ", "'ll", ".\nA", "<|endoftext|>"]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = [*ids_of(text), 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_contiguous_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length or 0))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining, free_space):
        def cost(rest, size):
            return (
                solve(rest, free_space - size)
                if size <= free_space
                else 1 + solve(rest, capacity - size)
            )

        costs = (
            cost(remaining[:i] + remaining[i + 1 :], size)
            for i, size in enumerate(remaining)
        )
        return min(costs, default=0)

    return solve(tuple(sorted(lengths)), 0)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    batches = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids for batch in batches for ids in batch.to_pylist()] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("memo_bytes", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(memo_bytes):
    encoder = TokenEncoder(tokenizer_path(), memo_bytes)
    for seed in range(12):
        texts = [prose(seed % 5, 120), None, prose(seed, 40)] if seed % 4 else [""]
        (batch,) = encoder.encode(pa.array(texts))
        assert batch.to_pylist() == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(monkeypatch):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 16)
    path = tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    texts = ["Two  Words, then more.", "", prose(1, 30), "x"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    batches = list(TokenEncoder(path).encode(pa.array(texts)))
    assert len(batches) > 1
    assert [ids for batch in batches for ids in batch.to_pylist()] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=9)), np.int64
    )
    bins = best_fit_decreasing(lengths, capacity)
    assert (np.bincount(bins, lengths) <= capacity).all()
    assert (
        lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(9, 34), 100) == 5
    assert lower_bound(np.array([70, 70, 40, 40, 40]), 100) == 4


def test_best_fit_selects_tightest_bin():
    assert best_fit_decreasing(np.array([1, 5, 7, 4]), 10).tolist() == [1, 1, 0, 1]


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = [
        *((doc_id, prose(doc_id, doc_id)) for doc_id in range(40)),
        (40, None),
        (41, " a" * 63),
        (42, " a" * 64),
        (43, prose(43, 50_000)),
        *[(44, "a repeated row")] * 2,
        (None, "no id"),
    ]
    packed_df = pack(
        cut_pieces(with_conflicting_columns(create_texts_df(spark, docs)), 64),
        64,
        partition_pieces=500,
    )
    expected = list(expected_pieces(docs, 64))
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    count_contiguous_sequences(packed_df, 64)
    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, offsets, doc_ids in rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], len(ids)])
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_cross_partition_exchange_reduces_sequence_count(spark):
    # Without an exchange, each partition packs 4+4, 3+3+3 and 3; two bins of 4+3+3 are optimal.
    lengths = [4, 4, 3, 3, 3, 3] * 6
    pieces_df = create_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    no_exchange_df = pack(pieces_df, 10, partition_pieces=6, exchanges=0)
    assert set(
        rows(no_exchange_df.select("partition_sequences", "partition_bound"))
    ) == {(3, 2)}
    exchanged_df = pack(pieces_df, 10, partition_pieces=6)
    assert (
        count_contiguous_sequences(no_exchange_df, 10),
        count_contiguous_sequences(exchanged_df, 10),
    ) == (18, 14)
    partition_stats = set(
        rows(exchanged_df.select("partition", "partition_sequences", "partition_bound"))
    )
    assert sum(num_sequences for _, num_sequences, _ in partition_stats) == 14
    assert all(bound <= num_sequences for _, num_sequences, bound in partition_stats)


def test_preserves_extra_columns_and_handles_edge_case_lengths(spark):
    pieces_df = create_df(
        spark, [(1, 0, None), (None, None, 3), (None, None, 3)], PIECE_SCHEMA
    )
    packed_df = pack(pieces_df.selectExpr("*", "'mine' AS item", "'mine' AS offset"), 4)
    assert (
        count_contiguous_sequences(packed_df, 4) == 2
        and rows(packed_df.select("item")) == [("mine",)] * 3
    )
    with pytest.raises(Exception, match="from 0 to 2 tokens"):
        pack(pieces_df, 2)


def test_empty_input(spark):
    assert rows(pack(cut_pieces(create_texts_df(spark, [])))) == []


def test_token_counts(spark):
    docs = [(0, None), (1, ""), (2, "Hello, wide world.")]
    counts_df = create_texts_df(spark, docs).select("doc_id", token_count("text"))
    assert dict(rows(counts_df)) == {doc_id: len(ids_of(text)) for doc_id, text in docs}


def test_job_packing_is_near_optimal(spark, small):
    packed_df = queries.pack_documents(spark, small.path)
    expected = list(
        expected_pieces(rows(small.sql("SELECT doc_id, text FROM documents")), 1024)
    )
    actual = rows(packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"))
    assert sorted(actual) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    bound = lower_bound(np.array([piece[3] for piece in expected]), 1024)
    assert bound <= count_contiguous_sequences(packed_df, 1024) <= bound + 1
