"""Jobs that analyse authors and their use of links, mentions and hashtags."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators import authors, features
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner, load_word_occurrences
from wordwash.sources.tables import read_texts


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the link hosts, mentions and hashtags that cleaning removes or turns into words."""
    return features.count_features(read_texts(spark, data_dir, "posts"))


FEATURE_COUNTS_SQL = f"""
WITH finds AS (
    SELECT post_id, author_id, 'link_host' AS kind,
           split_part(unnest(regexp_extract_all({sql.lower("text")}, '{sql.LINK_PATTERN}')), '/', 3)
               AS feature
    FROM posts
    UNION ALL SELECT post_id, author_id, 'mention', unnest({sql.extract_prefixed_names("@", "text")}) FROM posts
    UNION ALL SELECT post_id, author_id, 'hashtag', unnest({sql.extract_prefixed_names("#", "text")}) FROM posts
)
SELECT kind, feature, count(*) AS occurrences, count(DISTINCT post_id) AS posts,
       count(DISTINCT author_id) AS authors
FROM finds GROUP BY kind, feature
"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed mention graph, with a post count and a mutual flag for each edge."""
    return features.build_mention_edges(read_texts(spark, data_dir, "posts"))


MENTION_EDGES_SQL = f"""
SELECT source, target, count(DISTINCT post_id) AS posts,
       min(posted_at) AS first_at, max(posted_at) AS last_at,
       count(*) OVER (PARTITION BY least(source, target), greatest(source, target)) = 2 AS mutual
FROM (SELECT *, {sql.lower("author_id")} AS source, unnest({sql.extract_prefixed_names("@", "text")}) AS target
      FROM {sql.POSTS} WHERE author_id <> '')
WHERE source <> target GROUP BY source, target
"""


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's activity, vocabulary and content retained after cleaning."""
    posts = read_texts(spark, data_dir, "posts")
    return authors.author_profiles(posts, load_cleaner(spark, data_dir))


AUTHOR_PROFILES_SQL = f"""
WITH signed AS (FROM {sql.with_words(sql.POSTS)} WHERE author_id IS NOT NULL),
vocabulary AS (
    SELECT author_id, count(*) AS size, first(word ORDER BY n DESC, word) AS top_word
    FROM (SELECT author_id, word, count(*) AS n
          FROM (SELECT author_id, unnest(words) AS word FROM signed) GROUP BY ALL)
    GROUP BY author_id
)
SELECT author_id, count(*) AS posts, count(words[1]) AS kept_posts,
       sum(len(words))::BIGINT AS words, coalesce(size, 0) AS distinct_words, top_word,
       count(DISTINCT posted_at::DATE) AS active_days,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM signed LEFT JOIN vocabulary USING (author_id) GROUP BY author_id, size, top_word
"""


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five keywords by TF-IDF."""
    return authors.author_keywords(load_word_occurrences(spark, data_dir))


AUTHOR_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT author_id, word, count(*) AS count FROM {sql.POST_WORDS}
    WHERE author_id IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT *, count * ln((SELECT count(DISTINCT author_id) FROM counts)
                         / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT author_id,
       row_number() OVER (PARTITION BY author_id ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, count, score
FROM scores QUALIFY rank <= 5
"""
