"""Batch jobs that clean archives, maintain the cleaned table and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators import audit
from wordwash.operators.cleaning import expand_slang
from wordwash.operators.maintenance import (
    append_missing_rows,
    sync_table,
    diff_post_texts,
)
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner
from wordwash.session import new_shared_path
from wordwash.sources.stored import KeyedTable
from wordwash.sources.tables import SCHEMAS, read_table, read_texts


def clean_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean archived posts and write the non-empty results to a Parquet table.

    Rerunning with the same output directory appends only new posts.
    """
    return append_missing_rows(
        output_dir or new_shared_path(spark, "cleaned-posts"),
        _load_cleaned_posts(spark, data_dir),
    )


CLEAN_POSTS_SQL = (
    f"SELECT post_id, author_id, cleaned AS text, posted_at FROM {sql.CLEANED_POSTS}"
)


def reclean_after_stopword_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the cleaned table from 'english' to 'social' stopwords and return the diff."""
    table_dir = output_dir or new_shared_path(spark, "cleaned-posts")
    table = KeyedTable(spark, table_dir, SCHEMAS["posts"], ["post_id"])
    table.replace(_load_cleaned_posts(spark, data_dir))
    before = table.read()
    cleaner = load_cleaner(spark, data_dir, "social")
    sync_table(table, cleaner.clean(read_texts(spark, data_dir, "posts")))
    return diff_post_texts(before, table.read())


RECLEAN_AFTER_STOPWORD_CHANGE_SQL = f"""
SELECT post_id,
       CASE WHEN a.cleaned IS NULL THEN 'insert' WHEN b.cleaned IS NULL THEN 'delete'
            WHEN a.cleaned = b.cleaned THEN 'keep' ELSE 'update' END AS action,
       a.cleaned AS old_text, b.cleaned AS new_text
FROM {sql.with_nonempty_words("posts")} a FULL JOIN {sql.with_nonempty_words("posts", list_name="social")} b USING (post_id)
"""


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long documents with the same rules as posts, preserving their other columns."""
    return load_cleaner(spark, data_dir).clean(read_texts(spark, data_dir, "documents"))


CLEAN_DOCUMENTS_SQL = f"""
SELECT doc_id, cleaned AS text, lang, source, n_chars FROM {sql.with_nonempty_words("documents")}
"""


def clean_with_slang_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand slang in posts with user-defined rules, then clean them."""
    rules = read_table(spark, data_dir, "slang_rules")
    expanded = expand_slang(
        read_texts(spark, data_dir, "posts").select("post_id", "text"), rules
    )
    return load_cleaner(spark, data_dir).clean(expanded)


CLEAN_WITH_SLANG_RULES_SQL = f"""
WITH bare AS (
    SELECT post_id, {sql.delete(sql.lower("text"), sql.LINK_PATTERN, f"@{sql.WORD}+")} AS text FROM posts
), rewritten AS (
    SELECT post_id, string_agg(coalesce(expansion, word), '' ORDER BY place) AS text,
           count(expansion) AS replaced
    FROM (SELECT post_id, {sql.unnest_words(sql.split_char_runs("text"))} FROM bare)
    LEFT JOIN (FROM slang_rules WHERE regexp_full_match(term, '{sql.WORD}+')) ON term = word
    GROUP BY post_id
)
SELECT post_id, cleaned AS text, replaced FROM {sql.with_nonempty_words("rewritten")}
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts, words and distinct words remaining after each cleaning stage."""
    posts = read_texts(spark, data_dir, "posts")
    return audit.cleaning_funnel(posts, load_cleaner(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH staged AS (
    SELECT text, {sql.join_plain_words(sql.strip_features("text"))} AS plain, words
    FROM {sql.with_words("posts")}
), lists AS (
    SELECT 1 AS n, {sql.split("text")} AS words FROM staged
    UNION ALL SELECT 2, {sql.split("plain")} FROM staged
    UNION ALL SELECT 3, {sql.split(sql.expand_abbreviations("plain"))} FROM staged
    UNION ALL SELECT 4, words FROM staged
), uses AS (SELECT n, unnest(words) AS word FROM lists)
SELECT stage, stage_number,
       (SELECT count(*) FROM lists WHERE n = stage_number AND len(words) > 0) AS posts,
       (SELECT count(*) FROM lists WHERE n = stage_number AND words[1] IS NULL) AS empty_posts,
       (SELECT count(*) FROM uses WHERE n = stage_number) AS words,
       (SELECT count(DISTINCT word) FROM uses WHERE n = stage_number) AS distinct_words
FROM (VALUES ('raw', 1), ('features', 2), ('abbreviations', 3), ('stopwords', 4))
     AS stages(stage, stage_number)
"""


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each post through every cleaning step, to debug dropped or changed words."""
    posts = read_texts(spark, data_dir, "posts").select("post_id", "text")
    return audit.cleaning_steps(posts, load_cleaner(spark, data_dir))


CLEANING_STEPS_SQL = rf"""
SELECT post_id, text, {sql.lower("text")} AS lowered,
       {sql.delete("lowered", sql.LINK_PATTERN)} AS no_links,
       {sql.delete("no_links", f"@{sql.WORD}+")} AS no_mentions,
       {sql.delete("no_mentions", "[[:punct:]]")} AS no_punctuation,
       regexp_replace(no_punctuation, '\p{{Nd}}', '', 'g') AS no_digits,
       {sql.join_plain_words(sql.split("no_digits"))} AS plain_words,
       {sql.expand_abbreviations("plain_words")} AS expanded,
       CASE WHEN text IS NOT NULL THEN cleaned END AS cleaned
FROM {sql.with_words("posts")}
"""


def abbreviation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List words rewritten by the abbreviation rules, to find false positives on valid words."""
    posts = read_texts(spark, data_dir, "posts")
    return audit.find_abbreviation_changes(
        posts, read_table(spark, data_dir, "lexicon")
    )


ABBREVIATION_CHANGES_SQL = f"""
WITH counted AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT post_id) AS posts
    FROM (SELECT post_id, unnest({sql.split(sql.join_plain_words(sql.strip_features("text")))}) AS word
          FROM posts)
    GROUP BY word
)
SELECT word, {sql.expand_abbreviations("word")} AS replacement, occurrences, posts,
       word IN (SELECT word FROM lexicon) AS in_lexicon
FROM counted WHERE replacement <> word
"""


def lost_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List words dropped as too short or not entirely a-z, and flag the recoverable ones."""
    posts = read_texts(spark, data_dir, "posts")
    return audit.lost_words(posts, read_table(spark, data_dir, "lexicon"))


LOST_WORDS_SQL = f"""
SELECT word,
       CASE WHEN regexp_full_match(word, '[a-z]+') THEN 'short'
            WHEN regexp_matches(word, '[a-z]') THEN 'mixed' ELSE 'foreign' END AS reason,
       count(*) AS occurrences, {sql.delete("word", "[^a-z]")} AS letters,
       length(letters) >= 3 AND letters IN (SELECT word FROM lexicon) AS recoverable
FROM (SELECT unnest({sql.strip_features("text")}) AS word FROM posts)
WHERE NOT regexp_full_match(word, '[a-z]{{3,}}') GROUP BY word
"""


def slang_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per slang rule, to find unused rules and terms that need an expansion."""
    posts = read_texts(spark, data_dir, "posts")
    return audit.slang_rule_usage(posts, read_table(spark, data_dir, "slang_rules"))


SLANG_RULE_USAGE_SQL = f"""
WITH runs AS (
    SELECT post_id, unnest({sql.split_char_runs(sql.delete(sql.lower("text"), sql.LINK_PATTERN, f"@{sql.WORD}+"))})
           AS run
    FROM posts
), rules AS (
    SELECT *, regexp_full_match(term, '{sql.WORD}+') AND term = {sql.lower("term")} AS fits
    FROM slang_rules
)
SELECT term, expansion,
       CASE WHEN NOT fits THEN 'unmatchable' WHEN expansion IS NULL THEN 'undecided'
            WHEN count(run) = 0 THEN 'unused' ELSE 'active' END AS status,
       count(run) AS occurrences, count(DISTINCT post_id) AS posts
FROM rules LEFT JOIN runs ON run = CASE WHEN fits THEN term END GROUP BY term, expansion, fits
"""


def _load_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaner(spark, data_dir).clean(read_texts(spark, data_dir, "posts"))
