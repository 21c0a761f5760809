import numpy as np
import pyarrow as pa

from tests.llm.corpora import prose
from wordwash.llm import ragged
from wordwash.llm.minhash import shingle_sets


def test_large_batch_round_trips_through_slicing():
    texts = [prose(seed, seed % 700) for seed in range(3_000)]
    slices = list(
        ragged.iter_text_slices(pa.array(["skipped"] * 20 + [*texts, None])[20:])
    )
    assert len(slices) > 2
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == [
        *texts,
        "",
    ]
    sliced_shingles = [
        hashes for text_slice in slices for hashes in shingle_sets(text_slice, 2)
    ]
    assert all(map(np.array_equal, sliced_shingles, shingle_sets(pa.array(texts), 2)))
    data, offsets = ragged.text_bytes(slices[1][9:])
    assert ragged.split_bytes(data, offsets) == slices[1][9:].cast(pa.large_binary())


def test_small_arrow_batches_limits_batch_size_and_restores_conf(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    original_conf = spark.conf.getAll
    docs_df = spark.range(0, 900, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    with ragged.small_arrow_batches(spark):
        batch_sizes = docs_df.mapInArrow(
            get_batch_sizes, "rows long, bytes long"
        ).collect()
    assert sum(size.rows for size in batch_sizes) == 900
    assert max(size.bytes for size in batch_sizes) < 1.05 * ragged.SLICE_BYTES
    assert spark.conf.getAll == original_conf


def test_concat_ranges():
    assert ragged.concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
