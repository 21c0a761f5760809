"""Bin-pack documents into bounded-length sequences and report a lower bound on the sequence count.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are distributed
round-robin across partitions, each packed with best-fit decreasing and compared with a lower bound.
Partitions that exceed their bound exchange pieces and are repacked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.llm.bins import (
    best_fit_decreasing,
    compute_bin_layout,
    lower_bound,
    repack_underfilled_bins,
)
from wordwash.llm.ragged import (
    split_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_with_memory_release,
    small_arrow_batches,
)
from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.llm.tokens import TokenEncoder, tokenizer_path
from wordwash.operators.execution import (
    Materializer,
    prepare_join_side,
    materialize,
    temporary_tables,
)
from wordwash.operators.ordering import assign_row_numbers

PARTITIONS_PER_EXCHANGE = 8

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_PLAN_SCHEMA = ", ".join(
    f"{name} long" for name in ("item", "number", "length", *_PLACEMENT_COLUMNS)
)


def cut_pieces(
    docs: DataFrame, capacity: int = 1024, eos_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ``ids`` encoded as little-endian uint32.
    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one
    piece containing only ``eos_id``. Duplicate rows and rows with a null id are processed too;
    other columns are ignored.
    """
    path = tokenizer_path(tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(path)
        for batch in iter_with_memory_release(batches):
            offset = 0
            for token_ids in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][offset : offset + len(token_ids)],
                    token_ids,
                    capacity,
                    eos_id,
                )
                offset += len(token_ids)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_pieces: int = 20_000,
    exchanges: int = 2,
) -> DataFrame:
    """Pack pieces ``doc_id, piece, length, ...`` of at most ``capacity`` tokens into sequences.

    Adds or replaces ``sequence_id``, ``offset`` (pieces are contiguous within a sequence),
    ``partition``, ``partition_sequences`` (the partition's sequence count) and ``partition_bound``
    (a lower bound on that count). For up to ``exchanges`` rounds, partitions above their bound pool
    and repack their underfilled sequences, which never increases the sequence count.

    Pieces are assigned round-robin by descending length, so all partitions get the same length
    distribution and load regardless of skew. Ties are broken by ``doc_id, piece``. Every row,
    including duplicates, is placed exactly once; a null length is treated as 0. Planning shuffles
    only the lengths, not the payload.
    """
    with small_arrow_batches(pieces.sparkSession):
        items = materialize(
            wrap_in_struct(pieces, item=F.monotonically_increasing_id())
        )
    length = F.coalesce("row.length", F.lit(0)).cast("long")
    lengths = items.select("item", "row.doc_id", "row.piece", length.alias("length"))
    with temporary_tables(pieces.sparkSession) as materialize_temp:
        sort_keys = [F.desc("length"), "doc_id", "piece", "item"]
        numbered, num_pieces = assign_row_numbers(
            lengths, sort_keys, "number", materialize_temp
        )
        partition = F.col("number") % max(1, -(-num_pieces // partition_pieces))
        plan = materialize_temp(
            numbered.select("item", "number", "length", partition.alias("partition"))
            .groupBy("partition")
            .applyInArrow(lambda table: _pack_partition(table, capacity), _PLAN_SCHEMA)
        )
        for iteration in range(exchanges):
            if (
                new_plan := _repack_across_partitions(
                    plan, capacity, iteration, materialize_temp
                )
            ) is None:
                break
            plan = materialize_temp(new_plan)
        placements = materialize(plan.select("item", *_PLACEMENT_COLUMNS))
    return unwrap_struct(
        items.join(placements, "item"),
        **{name: F.col(name) for name in _PLACEMENT_COLUMNS},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces, returning ``sequence_id, ids, offsets, doc_ids``.

    The offsets mark document boundaries within a sequence, for building attention masks.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    num_full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
    doc_index = np.repeat(np.arange(len(token_ids)), num_full_pieces + 1)
    piece_index = concat_ranges(np.zeros_like(num_full_pieces), num_full_pieces + 1)
    first_length = remainder[doc_index] + 1
    length = np.where(piece_index == 0, first_length, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * capacity - length,
            "length": length,
            "ids": split_bytes(
                tokens, tokens.itemsize * lengths_to_offsets(length)
            ).cast(pa.binary()),
        }
    )


def _repack_across_partitions(
    plan: DataFrame, capacity: int, iteration: int, materialize_temp: Materializer
) -> DataFrame | None:
    """Repack partitions above their bound in random pools; return None if fewer than two qualify."""
    above_bound = (
        plan.filter("partition_sequences > partition_bound")
        .select("partition")
        .distinct()
    )
    random_order = [F.xxhash64(F.lit(str(iteration)), "partition"), "partition"]
    above_bound, num_partitions = assign_row_numbers(
        above_bound, random_order, "seat", materialize_temp
    )
    if num_partitions < 2:
        return None
    pool_id = F.col("seat") % -(-num_partitions // PARTITIONS_PER_EXCHANGE)
    pools = prepare_join_side(
        above_bound.select("partition", pool_id.alias("pool")), materialize_temp
    )
    repacked = (
        plan.join(pools, "partition")
        .groupBy("pool")
        .applyInArrow(lambda table: _repack_pool(table, capacity), _PLAN_SCHEMA)
    )
    return repacked.unionByName(plan.join(pools, "partition", "left_anti"))


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("number")
    lengths = table["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"pieces must have from 0 to {capacity} tokens")
    return _assign_bins_with_bounds(
        table, best_fit_decreasing(lengths, capacity), capacity
    )


def _repack_pool(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("number")
    bins = repack_underfilled_bins(
        table["sequence_id"].to_numpy(), table["length"].to_numpy(), capacity
    )
    return _assign_bins_with_bounds(table, bins, capacity)


def _assign_bins_with_bounds(
    table: pa.Table, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Assign bins round-robin to the source partitions and compute each partition's lower bound."""
    lengths = table["length"].to_numpy()
    partitions = np.unique(table["partition"].to_numpy())
    partition_index = bins % len(partitions)
    bin_counts = np.bincount(np.arange(bins.max() + 1) % len(partitions))
    bounds = np.array(
        [
            lower_bound(lengths[partition_index == i], capacity)
            for i in range(len(bin_counts))
        ]
    )
    first_indices, offsets = compute_bin_layout(bins, lengths)
    sequence_ids = table["number"].take(first_indices)
    placement = (
        sequence_ids,
        offsets,
        partitions[partition_index],
        bin_counts[partition_index],
        bounds[partition_index],
    )
    passthrough_columns = {name: table[name] for name in ("item", "number", "length")}
    return pa.table(passthrough_columns | dict(zip(_PLACEMENT_COLUMNS, placement)))
