"""Co-occurrence statistics for adjacent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.functions.arrays import adjacent_pairs
from wordwash.operators.execution import join_aggregate, materialize


def count_bigrams(posts: DataFrame) -> DataFrame:
    """Return ``first_word, second_word, count`` for adjacent word pairs in the posts."""
    bigrams = posts.select(F.inline(adjacent_pairs(F.col("words"))))
    return bigrams.groupBy("first_word", "second_word").count()


def bigram_collocations(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return frequent bigrams with their lift: observed count over the count expected by chance."""
    counts = materialize(count_bigrams(posts))
    frequent = counts.filter(F.col("count") >= min_count)
    for word_col, total_col in (("first_word", "starting"), ("second_word", "ending")):
        frequent = join_aggregate(
            frequent,
            counts.groupBy(word_col).agg(F.sum("count").alias(total_col)),
            word_col,
        )
    expected = F.col("starting") / counts.agg(F.sum("count")).scalar() * F.col("ending")
    return frequent.select(
        "first_word", "second_word", "count", (F.col("count") / expected).alias("lift")
    )


def build_word_edges(posts: DataFrame) -> DataFrame:
    """Count adjacencies between different words as undirected ``source, target, weight`` edges."""
    word_cols = ("first_word", "second_word")
    return (
        posts.select(F.inline(adjacent_pairs(F.col("words"))))
        .filter(F.col("first_word") != F.col("second_word"))
        .groupBy(
            F.least(*word_cols).alias("source"), F.greatest(*word_cols).alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
