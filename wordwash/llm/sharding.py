"""Shards of bounded size by extendible hashing (Fagin et al., 1979), in built-in functions only.

Each row has a hashed address, and a bucket holds the rows whose address starts with its prefix.
A bucket is split on the next bit only if it is too large. Prefixes are written with a 1 bit in
front, so the whole table is bucket 1 and the halves of bucket ``n`` are ``2n`` and ``2n + 1``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.operators.execution import prepare_join_side, temporary_tables

ADDRESS_BITS = 62
BITS_PER_PAGE = 12

_TEXT_BITS = 22


@dataclass(frozen=True)
class ShardDirectory:
    """Finds the shard of an address in pages of ``slot, shard``, each indexed by so many bits.

    A shard with a shorter prefix fills several slots. A page has slots only below the buckets that
    earlier pages left too large, so one deep split doesn't double the whole directory.
    """

    pages: list[tuple[int, DataFrame]]

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add ``shard``, a struct ``shard_id, depth, bytes``, to rows with an ``address``."""
        found = [f"shard_{bits}" for bits, _ in self.pages]
        for name, (bits, page) in zip(found, self.pages):
            rows = rows.withColumn("slot", _prefix(bits))
            rows = rows.join(page.withColumnRenamed("shard", name), "slot", "left")
        return rows.withColumn("shard", F.coalesce(*found)).drop("slot", *found)


def address(key: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """The hash of the key, followed by bits of the text's hash that can split a hot key."""
    key_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - ADDRESS_BITS + _TEXT_BITS)
    text_bits = F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - _TEXT_BITS)
    return F.lit(1 << ADDRESS_BITS) + F.shiftleft(key_bits, _TEXT_BITS) + text_bits


def build_directory(sizes: DataFrame, max_bytes: int) -> ShardDirectory:
    """The directory for rows ``address, bytes``.

    Each pass sums the rows by the next :data:`BITS_PER_PAGE` bits, and decides all splits down to
    there from those sums. Only rows of buckets that are still too large take part in the next.
    """
    pages, depth = [], 0
    with temporary_tables(sizes.sparkSession) as set_aside:
        while True:
            sizes = set_aside(sizes.select("address", "bytes"))
            bits = min(depth + BITS_PER_PAGE, ADDRESS_BITS)
            slots = set_aside(_resolve_slots(sizes, depth, bits, max_bytes))
            deepest, unsettled = slots.agg(
                F.max("shard.depth"), F.some(F.isnull("shard"))
            ).first()
            if deepest is not None or not unsettled:
                pages.append((deepest or 0, _build_page(slots, deepest or 0)))
            if not unsettled:
                return ShardDirectory(pages)
            too_large = prepare_join_side(
                slots.filter("shard IS NULL").select("slot"), set_aside
            )
            sizes, depth = (
                sizes.withColumn("slot", _prefix(bits)).join(too_large, "slot"),
                bits,
            )


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``n_bytes, shard_id, shard_depth, shard_bytes, oversized``.

    A row's size is that of its text in UTF-8, and 0 for null. Rows with the same ``key``, or with
    none, stay together unless they alone are too large. A shard is ``oversized`` only if no bit
    can split it: it holds a single document, or identical repeats of one. The result doesn't depend
    on the order of the rows, and more rows only ever split shards further.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = wrap_in_struct(docs, address=address(key), bytes=size)
    return unwrap_struct(
        build_directory(rows, max_bytes).look_up(rows),
        n_bytes=F.col("bytes"),
        shard_id=F.col("shard.shard_id"),
        shard_depth=F.col("shard.depth"),
        shard_bytes=F.col("shard.bytes"),
        oversized=F.col("shard.bytes") > max_bytes,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of :func:`assign_shards` to a new folder, as one Parquet file per shard."""
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def _prefix(bits: int) -> Column:
    return F.shiftright("address", ADDRESS_BITS - bits)


def _resolve_slots(
    sizes: DataFrame, known_bits: int, bits: int, max_bytes: int
) -> DataFrame:
    """Each used ``slot`` of so many bits, with the largest bucket around it that needs no split."""
    slots = sizes.groupBy(_prefix(bits).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    bucket = Window.partitionBy("shard_id")
    total = F.sum("bytes").over(bucket)
    is_final = (total <= max_bytes) | (
        F.min("low").over(bucket) == F.max("high").over(bucket)
    )
    shard = F.when(is_final, F.struct("shard_id", "depth", total.alias("bytes")))
    return (
        slots.withColumn("depth", F.explode(F.sequence(F.lit(known_bits), F.lit(bits))))
        .withColumn("shard_id", F.expr(f"shiftright(slot, {bits} - depth)"))
        .select("slot", shard.alias("shard"))
        .groupBy("slot")
        .agg(F.min("shard").alias("shard"))
    )


def _build_page(slots: DataFrame, bits: int) -> DataFrame:
    width = F.expr(f"shiftleft(1L, {bits} - shard.depth)")
    first = F.col("shard.shard_id") * width
    shards = slots.select("shard").filter("shard IS NOT NULL").distinct()
    return prepare_join_side(
        shards.withColumn("slot", F.explode(F.sequence(first, first + width - 1)))
    )
