"""Index, rank and match posts by their cleaned words."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.arrays import word_positions, word_tallies
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import prepare_join_side, join_aggregate, materialize
from wordwash.operators.ordering import top_per_group
from wordwash.sources import files


class WordIndex:
    """A Parquet-backed inverted index mapping each word to its posts and positions.

    Postings are partitioned into hash buckets and sorted by word within each file. A lookup scans
    a single bucket and reads only the pages that contain the word.
    """

    SCHEMA = "word string, post_id bigint, count int, positions array<int>"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def build(self, posts: DataFrame, num_buckets: int) -> None:
        """Write the index to a new directory. Rebalancing splits buckets skewed by common words."""
        bucket = F.crc32(F.col("word").cast("binary")) % num_buckets
        (
            posts.select("post_id", F.inline(word_positions(F.col("words"))))
            .select(
                "word", "post_id", F.array_size("positions").alias("count"), "positions"
            )
            .withColumn("bucket", bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "word", "post_id")
            .write.partitionBy("bucket")
            .parquet(f"{self._path}/postings")
        )
        files.make_folder(self._spark, f"{self._path}/buckets={num_buckets}")

    def read(self) -> DataFrame:
        """Read all postings in the index."""
        return self._scan(f"{self._path}/postings").drop("bucket")

    def look_up(self, word: str) -> DataFrame:
        """Return the postings for a cleaned word."""
        markers = files.glob_paths(self._spark, f"{self._path}/buckets=*")
        if not markers:
            raise FileNotFoundError(f"no finished word index in {self._path}")
        bucket = zlib.crc32(word.encode()) % int(markers[0].rpartition("=")[2])
        bucket_paths = files.glob_paths(
            self._spark, f"{self._path}/postings/bucket={bucket}"
        )
        return self._scan(*bucket_paths).filter(F.col("word") == word)

    def _scan(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self.SCHEMA).parquet(*paths)


def parse_search_terms(searches: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return ``search_id, terms`` for searches whose ``phrase`` has at least one cleaned word."""
    return (
        cleaner.with_words(searches, "phrase")
        .filter(F.array_size("words") > 0)
        .select("search_id", F.array_distinct("words").alias("terms"))
    )


def rank_posts(
    posts: DataFrame,
    searches: DataFrame,
    limit: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top posts by BM25 score for each search from :func:`parse_search_terms`.

    Scores are compared to six decimal places, and ties go to the lower post id.
    """
    terms = searches.select("search_id", F.explode("terms").alias("word"))
    distinct_terms = terms.select("word", F.lit(True).alias("wanted")).distinct()
    term_counts = (
        posts.withColumn("length", F.array_size("words"))
        .select("post_id", "length", F.posexplode(word_tallies(F.col("words"))))
        .select(
            "post_id", "length", "col.*", (F.col("pos") == 0).alias("stands_for_post")
        )
    )

    # In one pass, keep the postings for search terms and one row per post for corpus statistics.
    filtered_counts = materialize(
        join_aggregate(term_counts, distinct_terms, "word", "left").filter(
            F.col("wanted") | F.col("stands_for_post")
        )
    )
    stats_expr = F.struct(F.count("*").alias("posts"), F.avg("length").alias("length"))
    corpus_stats = filtered_counts.filter("stands_for_post").agg(stats_expr).scalar()
    postings = filtered_counts.filter("wanted")
    doc_frequencies = postings.groupBy("word").agg(F.count("*").alias("holders"))

    term_freq = F.col("count")
    doc_freq = F.col("holders")
    idf = F.log(1 + (corpus_stats["posts"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / corpus_stats["length"])
    scores = (
        join_aggregate(postings, terms.join(doc_frequencies, "word"), "word")
        .withColumn("score", idf * (k1 + 1) * term_freq / (term_freq + length_norm))
        .groupBy("search_id", "post_id")
        .agg(F.sum("score").alias("score"))
    )
    ranked = top_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "post_id"], limit
    )
    return ranked.select("search_id", "rank", "post_id", "score")


class SearchMatcher:
    """Finds posts that contain every term of a search, in batch or streaming mode.

    Each search uses only its longest term as the join key, since that tends to be the most
    selective. A post joins to a search at most once, so matching needs no aggregation or state.
    """

    def __init__(self, searches: DataFrame):
        by_length = F.transform(
            "terms", lambda term: F.struct(F.length(term), term.alias("term"))
        )
        self._filed = prepare_join_side(
            searches.withColumn("_word", F.array_max(by_length)["term"])
        )

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return each row of ``posts`` once per matching ``search_id``."""
        return (
            posts.withColumn("_word", F.explode(F.array_distinct("words")))
            .join(self._filed, "_word")
            .filter(F.array_size(F.array_except("terms", "words")) == 0)
            .drop("_word", "terms")
        )
