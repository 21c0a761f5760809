"""Index and search the archive."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators.search import WordIndex, rank_posts, parse_search_terms
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner, load_posts_with_words
from wordwash.session import new_shared_path
from wordwash.sources import files
from wordwash.sources.tables import read_table, read_texts, table_path

_MIN_BUCKETS = 48
_MAX_BUCKETS = 1 << 14
_ARCHIVE_BYTES_PER_BUCKET = 256 << 20


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store an inverted index from each cleaned word to its posts and positions."""
    archive_bytes = files.get_file_stats(spark, table_path(data_dir, "posts")).size
    num_buckets = min(
        max(archive_bytes // _ARCHIVE_BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS
    )
    index = WordIndex(spark, output_dir or new_shared_path(spark, "word-index"))
    index.build(load_posts_with_words(spark, data_dir), num_buckets)
    return index.read()


WORD_INDEX_SQL = f"""
SELECT word, post_id, count(*)::INT AS count, list(place::INT ORDER BY place) AS positions
FROM {sql.POST_WORDS} GROUP BY word, post_id
"""


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts per saved search by BM25, cleaning queries and posts identically."""
    cleaner = load_cleaner(spark, data_dir)
    search_terms = parse_search_terms(
        read_table(spark, data_dir, "saved_searches"), cleaner
    )
    return rank_posts(
        cleaner.with_words(read_texts(spark, data_dir, "posts")), search_terms
    )


SEARCH_POSTS_SQL = f"""
WITH archive AS (SELECT post_id, words FROM {sql.CLEANED_POSTS}),
corpus AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM archive),
terms AS (
    SELECT search_id, unnest(list_distinct(words)) AS word
    FROM {sql.with_nonempty_words("saved_searches", "phrase")}
), postings AS (
    SELECT post_id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT post_id, len(words) AS size, unnest(words) AS word FROM archive)
    GROUP BY post_id, size, word
), scores AS (
    SELECT search_id, post_id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))) AS score
    FROM terms JOIN postings USING (word), corpus GROUP BY ALL
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, post_id)::INT
           AS rank,
       post_id, score
FROM scores QUALIFY rank <= 10
"""
