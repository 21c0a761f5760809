"""Resolve each repost to the post it quotes and to the origin of its repost chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.patterns import WORD_CHAR
from wordwash.operators.execution import (
    Materializer,
    join_aggregate,
    materialize,
    temporary_tables,
)

_REPOST_PATTERN = rf"(?s)\ART @({WORD_CHAR}+): (.*)\z"
_ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"
_QUOTE_KEY = ["author_id", "is_cut", "quoted"]


def repost_origins(posts: DataFrame) -> DataFrame:
    """Return ``post_id, source_id, origin_id, depth, origin_reposts`` for each repost.

    A repost has the form 'RT @name: quote'. Its source is the named author's earliest post that
    matches the quote exactly, or by prefix if the quote ends in an ellipsis. The source must
    precede the repost, ordered by time and then ID. The origin is the root of the source chain,
    ``depth`` hops away. A repost without a source gets nulls and zeros.
    """
    posts = posts.withColumn("moment", F.struct("posted_at", "post_id"))
    author, quote = (
        F.regexp_extract("text", _REPOST_PATTERN, group) for group in (1, 2)
    )
    is_truncated = quote.endswith(_ELLIPSIS)
    quoted_text = F.left(quote, F.length(quote) - is_truncated.cast("int"))
    with temporary_tables(posts.sparkSession) as materializer:
        reposts = posts.filter(F.col("text").rlike(_REPOST_PATTERN)).select(
            "moment", author, is_truncated, quoted_text
        )
        reposts = materializer(reposts.toDF("moment", *_QUOTE_KEY))
        earliest_matches = _find_earliest_matches(
            posts.dropna(), reposts.select(_QUOTE_KEY).distinct(), materializer
        )
        source_id = F.when(
            F.col("first") < F.col("moment"), F.col("first.post_id")
        ).alias("source_id")
        joined_df = join_aggregate(
            reposts, earliest_matches, _QUOTE_KEY, "left", materializer
        )
        resolved_df = materialize(
            _resolve_chains(joined_df.select("moment.post_id", source_id), materializer)
        )
    repost_counts = resolved_df.groupBy("origin_id").agg(
        F.count("*").alias("origin_reposts")
    )
    result_df = join_aggregate(resolved_df, repost_counts, "origin_id", "left").fillna(
        0, "origin_reposts"
    )
    return result_df.select(
        "post_id", "source_id", "origin_id", "depth", "origin_reposts"
    )


def _find_earliest_matches(
    posts: DataFrame, quotes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each matched quote with the time and ID of its earliest matching post in ``first``.

    Quotes are indexed by author and their longest prefix whose length is a power of two. Each post
    joins on its few power-of-two prefixes, which avoids comparing it to every quote of its author.
    """

    def build_join_key(text_col: str) -> Column:
        return F.xxhash64(
            "author_id", F.expr(f"left({text_col}, shiftleft(1, bits) DIV 2)")
        )

    def count_length_bits(text_col: str) -> Column:
        return F.length(F.ltrim(F.bin(F.length(text_col)), F.lit("0")))

    quote_index = (
        quotes.withColumn("bits", count_length_bits("quoted"))
        .groupBy(build_join_key("quoted").alias("anchor"))
        .agg(
            F.collect_set(F.struct("is_cut", F.length("quoted").alias("size"))).alias(
                "wanted"
            )
        )
    )
    prefixes = posts.withColumn(
        "bits", F.explode(F.sequence(F.lit(0), count_length_bits("text")))
    )
    prefixes = prefixes.withColumn("anchor", build_join_key("text"))
    text_length = F.length("text")
    return (
        join_aggregate(prefixes, quote_index, "anchor", set_aside=materializer)
        .select("author_id", "text", "moment", F.inline("wanted"))
        .filter(
            (text_length == F.col("size"))
            | (F.col("is_cut") & (text_length > F.col("size")))
        )
        .groupBy("author_id", "is_cut", F.left("text", "size").alias("quoted"))
        .agg(F.min("moment").alias("first"))
    )


def _resolve_chains(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Find each repost's origin and depth by pointer doubling, in log n passes for a chain of n."""
    depth = F.col("source_id").isNotNull().cast("int")
    resolved_df = materializer(
        edges.withColumns({"origin_id": F.col("source_id"), "depth": depth})
    )
    while True:
        ancestors = resolved_df.filter("depth > 0").select(
            "post_id", "origin_id", "depth"
        )
        resolved_df = materializer(
            resolved_df.join(
                ancestors.toDF("origin_id", "further", "steps"), "origin_id", "left"
            ).select(
                "post_id",
                "source_id",
                F.coalesce("further", "origin_id").alias("origin_id"),
                (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
                F.col("further").isNotNull().alias("moved"),
            )
        )
        if resolved_df.filter("moved").isEmpty():
            return resolved_df.drop("moved")
