"""Approximate aggregations using sketches whose size is bounded regardless of input size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.operators.counts import with_day

# 2**14 HyperLogLog registers give a standard error of 0.8%, and take 16 kB at most.
HLL_PRECISION = 14

# On average, each count-min row overestimates by the total word count / COUNT_MIN_WIDTH.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 1 << 16


def build_daily_sketches(occurrences: DataFrame) -> DataFrame:
    """Return ``day, words, sketch``: each day's word count and HyperLogLog sketch of its words."""
    return (
        with_day(occurrences)
        .groupBy("day")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct word counts.

    Needs only the output of :func:`build_daily_sketches`. The unpartitioned windows run in a
    single task, but process just one small row per calendar day.
    """
    by_day = Window.orderBy(F.unix_date("day"))

    def estimate_since(day_offset: int) -> Column:
        union = F.hll_union_agg("sketch").over(
            by_day.rangeBetween(day_offset, Window.currentRow)
        )
        return F.hll_sketch_estimate(union)

    return sketches.select(
        "day",
        "words",
        F.hll_sketch_estimate("sketch").alias("day_vocabulary"),
        estimate_since(-6).alias("week_vocabulary"),
        estimate_since(Window.unboundedPreceding).alias("total_vocabulary"),
    )


def estimate_word_reach(occurrences: DataFrame) -> DataFrame:
    """Return each word's exact count and approximate number of distinct authors."""
    # Hash author ids because Spark's HyperLogLog sketch ignores empty strings.
    author_hash = F.when(F.col("author_id").isNotNull(), F.xxhash64("author_id"))
    author_count = F.hll_sketch_estimate(F.hll_sketch_agg("author", HLL_PRECISION))
    return (
        occurrences.select(author_hash.alias("author"), "word")
        .groupBy("word")
        .agg(F.count("*").alias("count"), author_count.alias("authors"))
    )


def build_count_min_sketch(counts: DataFrame) -> DataFrame:
    """Build a sketch of ``word, count`` with at most COUNT_MIN_DEPTH * COUNT_MIN_WIDTH counters."""
    cells = counts.select("count", _explode_sketch_cells(F.col("word")))
    return cells.groupBy("row", "cell").agg(F.sum("count").alias("counter"))


def estimate_counts(words: DataFrame, sketch: DataFrame) -> DataFrame:
    """Estimate each distinct word's count from the output of :func:`build_count_min_sketch`.

    Estimates are never below the true count.
    """
    total_words = sketch.filter(F.col("row") == 0).agg(F.sum("counter")).scalar()
    return (
        words.select("word", _explode_sketch_cells(F.col("word")))
        .join(sketch, ["row", "cell"], "left")
        .groupBy("word")
        .agg(F.min(F.coalesce("counter", F.lit(0))).alias("estimate"))
        .withColumn("total_words", F.coalesce(total_words, F.lit(0)))
    )


def length_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily p50, p90 and p99 post lengths, in raw characters and in cleaned words."""
    lengths = with_day(posts.filter(F.col("text").isNotNull())).select(
        "day",
        F.length("text").alias("raw_chars"),
        F.array_size("words").alias("cleaned_words"),
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.col("length").cast("long"), list(levels.values()), accuracy
    )
    return (
        lengths.unpivot("day", None, "measure", "length")
        .groupBy("day", "measure")
        .agg(
            F.count("*").alias("posts"),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )


def _explode_sketch_cells(word: Column) -> Column:
    hashes = [F.xxhash64(F.lit(row), word) for row in range(COUNT_MIN_DEPTH)]
    cells = F.array(
        *(F.pmod(value, F.lit(COUNT_MIN_WIDTH)).cast("int") for value in hashes)
    )
    return F.posexplode(cells).alias("row", "cell")
