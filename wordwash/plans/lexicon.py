"""Filter and lemmatise posts with the lexicon, and improve the lexicon from the data."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators import lexicon, spelling
from wordwash.operators.maintenance import refresh_lexicon
from wordwash.operators.records import decode
from wordwash.plans import sql
from wordwash.plans.inputs import load_word_counts, load_cleaner, load_posts_with_words
from wordwash.session import new_shared_path
from wordwash.sources.stored import KeyedTable
from wordwash.sources.tables import SCHEMAS, read_table, read_texts

_RAW_WORDS = f"(SELECT post_id, {sql.unnest_words(sql.split('text'))} FROM posts)"


def _suffix_candidates_sql(words: str) -> str:
    """Build a subquery with a candidate lemma (``guess``) and word class per suffix rule match."""
    return f"""(
        SELECT *, regexp_replace(word, rule[1] || '$', rule[2]) AS guess
        FROM {words} JOIN (
            SELECT initial, split(unnest(split(rules, ' ')), ':') AS rule
            FROM (VALUES ('N', 's: ses:s ves:f xes:x zes:z ches:ch shes:sh men:man ies:y'),
                         ('V', 's: ies:y es:e es: ed:e ed: ing:e ing:')) AS listed (initial, rules)
        ) ON ends_with(word, rule[1]))"""


def pos_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the nouns, adjectives and verbs in each post."""
    posts = read_texts(spark, data_dir, "posts").select("post_id", "text")
    return lexicon.pos_filter(posts, read_table(spark, data_dir, "lexicon"))


POS_FILTER_SQL = f"""
SELECT post_id, CASE WHEN text IS NOT NULL THEN ' ' || coalesce(kept, '') END AS text
FROM posts LEFT JOIN (
    SELECT post_id, string_agg(word || ' ', '' ORDER BY place) AS kept
    FROM {_RAW_WORDS} JOIN lexicon USING (word) WHERE {sql.IS_CONTENT_TAG} GROUP BY post_id
) USING (post_id)
"""


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the words in each post with their lemmas."""
    posts = read_texts(spark, data_dir, "posts").select("post_id", "text")
    return lexicon.lemmatize(posts, read_table(spark, data_dir, "lexicon")).drop("text")


LEMMATIZE_SQL = f"""
SELECT post_id, CASE WHEN text IS NOT NULL THEN coalesce(lemmas, '') END AS lemm_text
FROM posts LEFT JOIN (
    SELECT post_id, string_agg({sql.LEMMA}, ' ' ORDER BY place) AS lemmas
    FROM {_RAW_WORDS} LEFT JOIN lexicon USING (word) GROUP BY post_id
) USING (post_id)
"""


def lemma_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise each post's cleaned content words into the default input column for word counts."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    lemmatizer = lexicon.ContentLemmatizer(load_cleaner(spark, data_dir), lexicon_df)
    return lemmatizer.apply(read_texts(spark, data_dir, "posts").drop("posted_at"))


LEMMA_POSTS_SQL = f"SELECT * FROM {sql.content_lemmas('posts', 'post_id, author_id')}"


def lemma_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean topic records, then count the lemmas of their content words."""
    return lexicon.count_content_lemmas(
        decode(read_texts(spark, data_dir, "topic_records")),
        load_cleaner(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
    )


LEMMA_WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lemm_text, '[^\t-\r ]+')) AS word
      FROM {sql.content_lemmas(sql.DELIVERIES, "record_offset")})
GROUP BY word
"""


def word_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, lemmas and posts by day and word class to measure lexicon coverage."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    return lexicon.word_class_rollup(load_posts_with_words(spark, data_dir), lexicon_df)


WORD_CLASS_ROLLUP_SQL = f"""
WITH uses AS (
    SELECT post_id, coalesce(day::VARCHAR, 'undated') AS dated, {sql.LEMMA} AS base,
           CASE WHEN tag IS NULL THEN 'unknown' WHEN NOT {sql.IS_CONTENT_TAG} THEN 'other'
                WHEN tag LIKE 'N%' THEN 'noun' WHEN tag LIKE 'J%' THEN 'adjective'
                ELSE 'verb' END AS class
    FROM {sql.POST_WORDS} LEFT JOIN lexicon USING (word)
)
SELECT coalesce(dated, 'all') AS day, coalesce(class, 'all') AS word_class, count(*) AS words,
       count(DISTINCT base) AS lemmas, count(DISTINCT post_id) AS posts
FROM uses GROUP BY CUBE (dated, class) HAVING count(*) > 0
"""


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned words missing from the lexicon, with any lemma suggested by the suffix rules."""
    word_counts = load_word_counts(spark, data_dir)
    return lexicon.lexicon_gaps(word_counts, read_table(spark, data_dir, "lexicon"))


LEXICON_GAPS_SQL = f"""
WITH gaps AS (FROM {sql.WORD_COUNTS} ANTI JOIN lexicon USING (word)),
valid AS (
    SELECT word, first(guess ORDER BY length(guess), guess) AS suggested_lemma
    FROM {_suffix_candidates_sql("gaps")} SEMI JOIN lexicon ON lemma = guess AND tag[1] = initial
    WHERE guess <> '' GROUP BY word
)
SELECT word, count, suggested_lemma FROM gaps LEFT JOIN valid USING (word)
"""


def lemmatize_with_suffix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise cleaned posts, using suffix rules for regular forms not in the lookup tables."""
    posts = read_texts(spark, data_dir, "posts").select("post_id", "text")
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("lexicon", "inflections")
    )
    cleaned_posts = load_cleaner(spark, data_dir).clean(posts)
    return lexicon.lemmatize_with_suffix_rules(cleaned_posts, *lookup_tables).drop(
        "text"
    )


LEMMATIZE_WITH_SUFFIX_RULES_SQL = f"""
WITH classed AS (
    SELECT word, unnest(CASE WHEN tag IS NULL THEN ['n', 'v']
                             WHEN regexp_matches(tag, '[Vv]') THEN ['v']
                             ELSE ['n'] END) AS word_class
    FROM {sql.WORD_COUNTS} LEFT JOIN lexicon USING (word)
), irregular AS (
    SELECT word, first(lemma ORDER BY length(lemma), lemma) AS listed
    FROM classed JOIN inflections USING (word, word_class) WHERE lemma <> '' GROUP BY word
), regular AS (
    SELECT word, first(guess ORDER BY length(guess), guess) AS guessed
    FROM {_suffix_candidates_sql("classed")} SEMI JOIN lexicon ON lemma = guess AND tag[1] = initial
    WHERE guess <> '' AND word_class = lower(initial) GROUP BY word
)
SELECT post_id,
       string_agg(coalesce(nullif(lemma, ''), listed, guessed, word), ' ' ORDER BY place)
           AS lemm_text,
       count(guessed) FILTER (coalesce(nullif(lemma, ''), listed) IS NULL) AS by_rule
FROM {sql.POST_WORDS} LEFT JOIN lexicon USING (word)
     LEFT JOIN irregular USING (word) LEFT JOIN regular USING (word)
GROUP BY post_id
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest known words at edit distance 1 from unknown words, as candidates for new rules."""
    word_counts = load_word_counts(spark, data_dir)
    return spelling.spelling_suggestions(
        word_counts, read_table(spark, data_dir, "lexicon")
    )


SPELLING_SUGGESTIONS_SQL = f"""
WITH shortened AS (
    SELECT word, count, word IN (SELECT word FROM lexicon) AS known,
           word[:cut - 1] || word[cut + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(word) + 2)) AS cut FROM {sql.WORD_COUNTS}
          WHERE length(word) <= (SELECT max(length(word)) + 1 FROM lexicon))
), slips AS (
    SELECT DISTINCT a.word, a.count, b.word AS other, b.count AS other_count
    FROM shortened a JOIN shortened b USING (rest)
    WHERE NOT a.known AND b.known AND damerau_levenshtein(a.word, b.word) = 1
)
SELECT word, count, first(other ORDER BY other_count DESC, other) AS suggestion,
       max(other_count) AS suggestion_count, count(*) AS candidates
FROM slips GROUP BY word, count
"""


def lexicon_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each word's most frequent hand-annotated tag into a stored copy of the lexicon."""
    output_path = output_dir or new_shared_path(spark, "lexicon")
    lexicon_table = KeyedTable(spark, output_path, SCHEMAS["lexicon"], ["word"])
    lexicon_table.write(read_table(spark, data_dir, "lexicon"), "original")
    return refresh_lexicon(
        lexicon_table, read_table(spark, data_dir, "tagged_sentences")
    )


LEXICON_REFRESH_SQL = """
WITH tagged AS (
    SELECT token.word, token.tag, count(*) AS n
    FROM (SELECT unnest(tokens) AS token FROM tagged_sentences)
    WHERE token.word IS NOT NULL AND token.tag IS NOT NULL GROUP BY ALL
), evidence AS (
    SELECT word, sum(n)::BIGINT AS seen,
           CASE WHEN sum(n) >= 3 THEN first(tag ORDER BY n DESC, tag) END AS learned
    FROM tagged GROUP BY word
)
SELECT word, coalesce(learned, tag) AS tag, lemma, coalesce(seen, 0) AS seen,
       CASE WHEN lexicon.word IS NULL THEN 'insert'
            WHEN learned IS NULL OR learned = lexicon.tag THEN 'keep' ELSE 'update' END AS action
FROM lexicon FULL JOIN evidence USING (word)
WHERE lexicon.word IS NOT NULL OR learned IS NOT NULL
"""
