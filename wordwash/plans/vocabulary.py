"""Exact word frequency and co-occurrence counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.times import utc_day
from wordwash.operators import cooccurrence, counts, itemsets
from wordwash.operators.maintenance import WordCountTable
from wordwash.plans import sql
from wordwash.plans.inputs import (
    load_daily_word_counts,
    load_word_counts,
    load_cleaner,
    load_posts_with_words,
)
from wordwash.session import new_shared_path
from wordwash.sources.tables import read_table, read_texts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the raw posts."""
    return counts.word_count(read_texts(spark, data_dir, "posts"), "text")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r ]+')) AS word FROM posts) GROUP BY word
"""


def clean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the cleaned posts."""
    return load_word_counts(spark, data_dir)


CLEAN_WORD_COUNT_SQL = f"SELECT * FROM {sql.WORD_COUNTS}"


def merge_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a word count table from the archive and daily records, then reprocess the last day."""
    output_path = output_dir or new_shared_path(spark, "word-counts")
    table = WordCountTable(spark, output_path, load_cleaner(spark, data_dir))
    table.load_archive(read_texts(spark, data_dir, "posts"))
    records = read_table(spark, data_dir, "topic_records")
    if loaded_days := table.load_days(records):
        table.load_days(
            records.filter(utc_day(F.col("record_time")) == loaded_days[-1])
        )
    return table.read()


MERGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count, min(day) AS first_day, max(day) AS last_day
FROM (SELECT word, day FROM {sql.POST_WORDS}
      UNION ALL SELECT unnest(words), record_time::DATE FROM {sql.CLEANED_RECORDS})
GROUP BY word
"""


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent cleaned words for each UTC day."""
    return counts.top_words_per_day(load_daily_word_counts(spark, data_dir))


TOP_WORDS_PER_DAY_SQL = f"""
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::INT AS rank, word,
       count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM {sql.POST_WORDS} WHERE day IS NOT NULL GROUP BY day, word QUALIFY rank <= 20
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words for each UTC day by lift over the previous seven days."""
    return counts.trending_words(load_posts_with_words(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH held AS (SELECT DISTINCT day, word, post_id FROM {sql.POST_WORDS} WHERE day IS NOT NULL),
daily AS (SELECT day, word, count(*) AS posts FROM held GROUP BY ALL),
days AS (SELECT day, count(DISTINCT post_id) AS n FROM held GROUP BY ALL),
weeks AS (
    SELECT a.day, a.n, sum(b.n) AS m
    FROM days a JOIN days b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
), history AS (
    SELECT a.day, a.word, a.posts, coalesce(sum(b.posts), 0)::BIGINT AS earlier_posts
    FROM daily a LEFT JOIN daily b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1
    WHERE a.posts >= 3 GROUP BY ALL
)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY posts / (earlier_posts + 1) DESC, word)::INT
           AS rank,
       word, posts, earlier_posts, (posts / n) / ((earlier_posts + 1) / m) AS lift
FROM history JOIN weeks USING (day) QUALIFY rank <= 10
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned words by frequency and compute their cumulative share of the corpus."""
    return counts.vocabulary_coverage(clean_word_count(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
SELECT word, count, row_number() OVER w AS rank, (sum(count) OVER w)::BIGINT AS covered,
       sum(count) OVER w / sum(count) OVER () AS coverage
FROM {sql.WORD_COUNTS} WINDOW w AS (ORDER BY count DESC, word)
"""


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned words common enough across posts and authors to be stopword candidates."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return counts.stopword_candidates(
        load_posts_with_words(spark, data_dir), stop_words
    )


STOPWORD_CANDIDATES_SQL = f"""
WITH uses AS (SELECT word, post_id, author_id FROM {sql.POST_WORDS}),
overall AS (SELECT count(DISTINCT post_id) AS n, count(DISTINCT author_id) AS a FROM uses),
reach AS (
    SELECT word, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors
    FROM uses GROUP BY word
), lists AS (
    SELECT word, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS listed
    FROM stop_words GROUP BY word
)
SELECT word, posts, authors, posts / n AS post_share, coalesce(listed, '') AS other_lists
FROM reach LEFT JOIN lists USING (word), overall
WHERE 100 * posts >= n AND 20 * authors >= a
"""


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams of cleaned words, with their lift over chance co-occurrence."""
    return cooccurrence.bigram_collocations(load_posts_with_words(spark, data_dir))


BIGRAM_COLLOCATIONS_SQL = f"""
WITH bigrams AS (
    SELECT word AS first_word, words[place + 1] AS second_word, count(*) AS count
    FROM {sql.POST_WORDS} WHERE place < len(words) GROUP BY ALL
)
SELECT *, count * sum(count) OVER () / (sum(count) OVER (PARTITION BY first_word)
                                        * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM bigrams QUALIFY count >= 5
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three cleaned words that co-occur in a post."""
    return itemsets.frequent_word_sets(load_posts_with_words(spark, data_dir))


FREQUENT_WORD_SETS_SQL = f"""
WITH held AS (SELECT DISTINCT post_id, word FROM {sql.POST_WORDS}),
total AS (SELECT count(DISTINCT post_id) AS n, greatest(5, n / 2000) AS needed FROM held),
common AS (FROM held QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT needed FROM total)),
pairs AS (
    SELECT post_id, x.word AS a, y.word AS b
    FROM common x JOIN common y USING (post_id) WHERE x.word < y.word
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (SELECT needed FROM total)
), sets AS (
    SELECT a || ' ' || b AS words, 2 AS size FROM pairs
    UNION ALL
    SELECT concat_ws(' ', a, x.b, y.b), 3 FROM pairs x JOIN pairs y USING (post_id, a)
    WHERE x.b < y.b
)
SELECT words, size, count(*) AS posts, count(*) / (SELECT n FROM total) AS support
FROM sets GROUP BY words, size HAVING count(*) >= (SELECT needed FROM total)
"""
