"""Per-author activity, vocabulary and keywords.

To avoid skew, a prolific author's words are first aggregated by author and word, which distributes
them across all tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.text import join_words
from wordwash.functions.times import utc_day
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import (
    Materializer,
    prepare_join_side,
    join_aggregate,
    materialize,
)
from wordwash.operators.ordering import top_per_group

_POSTS_PER_TASK = 200_000

# An author with more than this fraction of one task's posts is prolific, so there are fewer than
# four prolific authors per task.
_PROLIFIC_SHARE = 0.25


def author_profiles(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Summarize each author's activity, vocabulary and number of posts left after cleaning.

    Most authors rarely repeat a word within a task, so map-side aggregation would still shuffle a
    row for nearly every word. Their cleaned posts are repartitioned by author before counting.
    Prolific authors would skew those partitions, so their posts are aggregated map-side instead.
    """
    authored_posts = posts.filter(F.col("author_id").isNotNull())
    activity = materialize(
        authored_posts.groupBy("author_id").agg(
            F.count("*").alias("posts"),
            F.count_distinct(utc_day(F.col("posted_at"))).alias("active_days"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
    )
    total_posts = activity.agg(F.sum("posts")).first()[0] or 0
    num_partitions = _aggregation_partition_count(posts.sparkSession, total_posts)
    is_prolific = F.col("posts") > _PROLIFIC_SHARE * total_posts / num_partitions
    prolific_authors = prepare_join_side(
        activity.filter(is_prolific).select("author_id")
    )

    prolific_posts = cleaner.with_words(
        authored_posts.join(prolific_authors, "author_id", "semi")
    )
    regular_posts = cleaner.with_words(
        authored_posts.join(prolific_authors, "author_id", "anti")
    )
    # Materialize one row per author so the aggregation tasks need no memory for the join or its
    # shuffle.
    regular_vocabulary = materialize(
        _count_author_words(_repartition_by_author(regular_posts, num_partitions))
    )
    vocabulary = regular_vocabulary.union(_count_author_words(prolific_posts))
    count_cols = ["kept_posts", "words", "distinct_words"]
    return (
        activity.join(vocabulary, "author_id", "left")
        .fillna(0, count_cols)
        .select(
            "author_id",
            "posts",
            *count_cols,
            "top_word",
            "active_days",
            "first_at",
            "last_at",
        )
    )


def compute_author_tfidf(
    occurrences: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Compute TF-IDF (``author_id, word, count, score``) with each author's posts as a document."""
    counts = keep(
        occurrences.dropna(subset="author_id").groupBy("author_id", "word").count()
    )
    num_authors = counts.agg(F.count_distinct("author_id")).scalar()
    doc_freq = counts.groupBy("word").agg(F.count("*").alias("users"))
    idf = doc_freq.select("word", F.log(num_authors / F.col("users")).alias("rarity"))
    return join_aggregate(counts, idf, "word", set_aside=keep).select(
        "author_id", "word", "count", (F.col("count") * F.col("rarity")).alias("score")
    )


def author_keywords(occurrences: DataFrame, limit: int = 5) -> DataFrame:
    """Return each author's top words by TF-IDF. Scores equal to six decimals count as a tie."""
    order = [F.round("score", 6).desc(), "word"]
    top_words = top_per_group(
        compute_author_tfidf(occurrences), ["author_id"], order, limit
    )
    return top_words.select("author_id", "rank", "word", "count", "score")


def _aggregation_partition_count(spark: SparkSession, posts: int) -> int:
    """Return at least twice the shuffle partitions, as each task holds partial and final counts."""
    return max(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        posts // _POSTS_PER_TASK,
    )


def _repartition_by_author(posts: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by author, shuffling ``words`` as a string, which is half an array's size."""
    return (
        posts.filter(F.array_size("words") > 0)
        .select("author_id", join_words(F.col("words")).alias("cleaned"))
        .repartition(num_partitions, "author_id")
        .select("author_id", F.split("cleaned", " ").alias("words"))
    )


def _count_author_words(posts: DataFrame) -> DataFrame:
    return (
        posts.select("author_id", F.posexplode("words").alias("position", "word"))
        .groupBy("author_id", "word")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("position") == 0).alias("posts_opened"),
        )
        .groupBy("author_id")
        .agg(
            F.sum("posts_opened").alias("kept_posts"),
            F.sum("uses").alias("words"),
            F.count("*").alias("distinct_words"),
            F.min(F.struct(-F.col("uses"), "word"))["word"].alias("top_word"),
        )
    )
