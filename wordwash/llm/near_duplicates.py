"""Group near-duplicate documents using circulant MinHash LSH and exact Jaccard similarity.

Documents whose signatures match in a band share a bucket. The result is equivalent to comparing
all pairs in every bucket, without enumerating those pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader (its smallest id) once, regardless of how
   many buckets they share. This resolves buckets of duplicates.
3. If a leader's members still span several groups, those with too few shingles occurring in other
   groups are pruned. This resolves buckets of texts that only share a passage.
4. The rest are compared in tiles of bounded size, which return only edges that merge groups.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.graphs.components import connected_components
from wordwash.llm.minhash import CirculantMinHash, band_keys, shingle_sets
from wordwash.llm.ragged import (
    lengths_to_offsets,
    iter_with_memory_release,
    small_arrow_batches,
    iter_text_slices,
)
from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.models.kernels import to_lists
from wordwash.operators.execution import (
    Materializer,
    prepare_join_side,
    materialize,
    temporary_tables,
)
from wordwash.operators.tiles import compare_in_tiles

ROWS_PER_BAND = 5
SHINGLES_PER_TILE = 500_000

_DESCRIBED = "doc_id long, digest binary, n_shingles long"


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    Two documents match if the Jaccard similarity of their full sets of ``width``-word shingles is
    at least ``similarity``. The number of bands is chosen so that a match is missed with
    probability at most ``false_negative_rate``. Each connected component is identified by its
    smallest id, and that document is marked ``kept``.

    A null text or one without words matches nothing. Rows with the same id are treated as one
    document with the matches of all their texts. A row with a null id matches nothing, has a null
    component and is kept. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    with small_arrow_batches(docs.sparkSession), temporary_tables(
        docs.sparkSession
    ) as set_aside:
        hashed_docs = set_aside(
            _compute_lsh_buckets(
                docs, width, _bands_needed(similarity, false_negative_rate), seed
            )
        )
        valid_docs = hashed_docs.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = set_aside(
            valid_docs.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        )
        docs_with_representative = valid_docs.join(representatives, "digest")
        candidate_pairs = _followers(
            docs_with_representative.filter("doc_id = first_id"), set_aside
        )
        doc_shingles = set_aside(
            _candidate_shingle_sets(docs, candidate_pairs, width, set_aside)
        )

        exact_matches = docs_with_representative.filter("doc_id != first_id").select(
            "doc_id", "first_id"
        )
        groups = _find_components(
            exact_matches.union(
                _match_bucket_leaders(candidate_pairs, doc_shingles, threshold)
            ),
            set_aside,
        )
        cross_group_edges = set_aside(
            _find_cross_group_edges(
                candidate_pairs, doc_shingles, groups, threshold, set_aside
            )
        )
        labelled_docs = _relabel(
            hashed_docs.withColumn("group", F.col("doc_id")), groups
        )
        if not cross_group_edges.isEmpty():
            labelled_docs = _relabel(
                labelled_docs, _find_components(cross_group_edges, set_aside)
            )
        return materialize(
            labelled_docs.select(
                "doc_id",
                "n_shingles",
                F.col("group").alias("component_id"),
                F.col("doc_id").eqNullSafe(F.col("group")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks ``kept``, with all their columns.

    If several rows share an id, the one whose text sorts first is kept.
    """
    id_counts = (
        near_duplicate_groups(docs, width, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = prepare_join_side(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    wrapped_docs = wrap_in_struct(docs, doc_id=F.col("doc_id"))
    unique_rows = wrapped_docs.join(duplicate_ids, "doc_id", "left_anti").select("row")
    if duplicate_ids.filter("kept").isEmpty():
        return unwrap_struct(unique_rows)
    duplicates_by_id = wrapped_docs.join(
        duplicate_ids.filter("kept"), "doc_id"
    ).groupBy("doc_id")
    deduplicated_rows = duplicates_by_id.agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return unwrap_struct(unique_rows.union(deduplicated_rows.select("row")))


def _bands_needed(similarity: float, false_negative_rate: float) -> int:
    band_miss_rate = 1 - similarity**ROWS_PER_BAND
    return (
        max(1, math.ceil(math.log(false_negative_rate, band_miss_rate)))
        if band_miss_rate
        else 1
    )


def _meets_similarity_threshold(
    intersection_size, size, other_size, threshold: Fraction
):
    """Check the Jaccard threshold using integer arithmetic; accepts columns or NumPy arrays."""
    return threshold.denominator * intersection_size >= threshold.numerator * (
        size + other_size - intersection_size
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in iter_with_memory_release(batches):
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            sets = shingle_sets(texts, width)
            metadata = {
                "doc_id": batch["doc_id"].slice(offset, len(texts)),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
            }
            yield pa.record_batch(metadata), sets
            offset += len(texts)


def _compute_lsh_buckets(
    docs: DataFrame, width: int, num_bands: int, seed: int
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(num_bands * ROWS_PER_BAND, seed)
        for rows, sets in _iter_shingle_sets(batches, width):
            buckets = band_keys(hasher.signatures(sets), num_bands)
            yield rows.append_column("buckets", to_lists(buckets))

    return docs.mapInArrow(add_buckets, f"{_DESCRIBED}, buckets array<long>")


def _followers(hashed_docs: DataFrame, set_aside: Materializer) -> DataFrame:
    """Pair each document with the leaders of its buckets, as ``doc_id, leader, in_crowd``.

    ``in_crowd`` is true if the pair comes from a bucket with more than two members. Most shared
    buckets have exactly two, which the min/max aggregation already identifies without a join.
    """
    hashed_docs = set_aside(hashed_docs.select("doc_id", "buckets"))
    bucket_members = hashed_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = set_aside(
        bucket_members.groupBy("bucket")
        .agg(F.min("doc_id"), F.max("doc_id"), F.count("*"))
        .toDF("bucket", "leader", "last", "n")
        .filter("leader < last")
    )
    large_buckets = prepare_join_side(
        shared_buckets.filter("n > 2").select("bucket", "leader"), set_aside
    )
    return set_aside(
        bucket_members.join(large_buckets, "bucket")
        .filter("doc_id != leader")
        .selectExpr("doc_id", "leader", "true AS in_crowd")
        .union(shared_buckets.selectExpr("last", "leader", "false"))
        .groupBy("doc_id", "leader")
        .agg(F.some("in_crowd").alias("in_crowd"))
    )


def _candidate_shingle_sets(
    docs: DataFrame, candidate_pairs: DataFrame, width: int, set_aside: Materializer
) -> DataFrame:
    """Recompute shingle sets for documents that share a bucket; storing all sets would cost more."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _iter_shingle_sets(batches, width):
            yield rows.append_column("shingles", pa.array(sets, pa.list_(pa.int64())))

    candidate_ids = candidate_pairs.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    candidate_docs = docs.join(
        prepare_join_side(candidate_ids, set_aside), "doc_id", "left_semi"
    ).distinct()
    return candidate_docs.mapInArrow(
        add_shingles, f"{_DESCRIBED}, shingles array<long>"
    )


def _match_bucket_leaders(
    candidate_pairs: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    leader_shingles = doc_shingles.selectExpr(
        "doc_id AS leader", "n_shingles AS n_others", "shingles AS others"
    )
    intersection_size = F.array_size(F.array_intersect("shingles", "others")).cast(
        "long"
    )
    return (
        candidate_pairs.join(doc_shingles, "doc_id")
        .join(leader_shingles, "leader")
        .filter(
            _meets_similarity_threshold(
                intersection_size, F.col("n_shingles"), F.col("n_others"), threshold
            )
        )
        .select("doc_id", "leader")
    )


def _find_components(edges: DataFrame, set_aside: Materializer) -> DataFrame:
    components = connected_components(edges.toDF("source", "target"), set_aside)
    return components.select(F.col("name").alias("group"), "component")


def _relabel(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups, "group", "left")
    return joined.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _find_cross_group_edges(
    candidate_pairs: DataFrame,
    doc_shingles: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    set_aside: Materializer,
) -> DataFrame:
    cell_members = candidate_pairs.filter("in_crowd").selectExpr(
        "leader AS cell", "doc_id", "doc_id AS group"
    )
    cell_members = set_aside(_relabel(cell_members, groups))
    multi_group_cells = (
        cell_members.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    unresolved_members = set_aside(
        cell_members.join(prepare_join_side(multi_group_cells, set_aside), "cell")
    )
    unresolved_docs = prepare_join_side(
        unresolved_members.select("doc_id", "group").distinct(), set_aside
    )
    candidate_docs = _filter_by_cross_group_overlap(
        doc_shingles.join(unresolved_docs, "doc_id"), threshold, set_aside
    )
    candidate_docs = set_aside(
        doc_shingles.join(candidate_docs, ["doc_id", "digest"], "left_semi")
    )
    candidate_members = unresolved_members.join(candidate_docs, "doc_id").selectExpr(
        "cell", "doc_id AS id", "n_shingles AS weight", "group", "largest", "shingles"
    )
    # Members of a cell's largest group do not need to be compared with each other.
    return compare_in_tiles(
        candidate_members.filter("group != largest"),
        candidate_members,
        lambda left, right: _find_spanning_edges(left, right, threshold),
        "source long, target long",
        SHINGLES_PER_TILE,
        set_aside,
    ).distinct()


def _filter_by_cross_group_overlap(
    doc_shingles: DataFrame, threshold: Fraction, set_aside: Materializer
) -> DataFrame:
    """Keep documents that share enough shingles with other groups to possibly meet the threshold."""
    exploded_shingles = doc_shingles.withColumn("shingle", F.explode("shingles"))
    cross_group_flags = exploded_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_foreign")
    )
    overlap_size = F.col("count")
    return (
        exploded_shingles.join(
            prepare_join_side(cross_group_flags.filter("is_foreign"), set_aside),
            "shingle",
        )
        .groupBy("doc_id", "digest", "n_shingles")
        .count()
        .filter(
            _meets_similarity_threshold(
                overlap_size, F.col("n_shingles"), overlap_size, threshold
            )
        )
    )


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Links between groups, from one tile: as few as it takes to join all that belong together."""
    combined = pa.concat_tables([right.select(["shingles"]), left.select(["shingles"])])
    shingles = combined["shingles"].combine_chunks().flatten().dictionary_encode()
    shingle_ids = shingles.indices.to_numpy()
    sizes = np.concatenate([right["weight"], left["weight"]])
    groups = np.concatenate([right["group"], left["group"]])
    offsets = lengths_to_offsets(sizes)
    num_right = len(right)

    shingle_mask = np.zeros(len(shingles.dictionary), bool)
    edges = []
    for left_index in range(num_right, len(sizes)):
        if (groups[:num_right] == groups[left_index]).all():
            continue
        left_shingle_ids = shingle_ids[offsets[left_index] : offsets[left_index + 1]]
        shingle_mask[left_shingle_ids] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask[shingle_ids[: offsets[num_right]]],
            offsets[:num_right],
            dtype=np.int64,
        )
        shingle_mask[left_shingle_ids] = False
        matched_groups = groups[:num_right][
            _meets_similarity_threshold(
                intersection_sizes, sizes[:num_right], sizes[left_index], threshold
            )
        ]
        if groups_to_merge := set(matched_groups.tolist()) - {groups[left_index]}:
            edges += [(groups[left_index], group) for group in groups_to_merge]
            groups[np.isin(groups, list(groups_to_merge))] = groups[left_index]
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"source": edge_array[:, 0], "target": edge_array[:, 1]})
