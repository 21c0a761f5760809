"""Audit reports for text cleaning: how much each stage removes and which words the rules affect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.abbreviations import (
    ABBREVIATIONS,
    Rule,
    expand_word,
    fix_abbreviations,
    may_need_expansion,
)
from wordwash.functions.arrays import string_array
from wordwash.functions.cleaning import (
    remove_mentions_punctuation_digits,
    expand_words,
    lowercase_and_remove_urls,
    extract_plain_words,
    remove_digits,
    remove_links,
    remove_mentions,
    remove_punctuation,
    extract_clean_words,
)
from wordwash.functions.patterns import WORD_CHAR
from wordwash.functions.text import is_single_word, join_words, split_words
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import evaluate_once

STAGES = ("raw", "features", "abbreviations", "stopwords")


def cleaning_funnel(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count posts, words and distinct words left after each stage, in one pass over ``text``."""
    text = F.col("text")
    staged = evaluate_once(posts.select(text), "features", extract_clean_words(text))
    staged = evaluate_once(
        staged, "abbreviations", expand_words(F.col("features"), cleaner.rules)
    )
    staged = staged.withColumns(
        {"raw": split_words(text), "stopwords": F.col("abbreviations")}
    )
    staged = cleaner.without_stopwords(staged, "stopwords")

    # Count each post once, at its first word. An empty post explodes to a single null word.
    per_word = (
        staged.select(F.posexplode(F.array(*STAGES)).alias("index", "words"))
        .select("index", F.posexplode_outer("words").alias("position", "word"))
        .groupBy("index", "word")
        .agg(
            F.count_if(F.col("position") == 0).alias("posts"),
            F.count_if(F.col("word").isNull()).alias("empty_posts"),
            F.count("word").alias("words"),
        )
    )
    per_stage = per_word.groupBy("index").agg(
        *(F.sum(name).alias(name) for name in ("posts", "empty_posts", "words")),
        F.count("word").alias("distinct_words"),
    )
    stages = posts.sparkSession.tvf.posexplode(string_array(STAGES)).toDF(
        "index", "stage"
    )
    return (
        stages.join(per_stage, "index", "left")
        .withColumn("stage_number", F.col("index") + 1)
        .select(
            "stage", "stage_number", "posts", "empty_posts", "words", "distinct_words"
        )
        .fillna(0)
    )


def cleaning_steps(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Add a column with the output of each cleaning step on ``text``, ending with ``cleaned``."""
    steps = {
        "lowered": F.lower,
        "no_links": remove_links,
        "no_mentions": remove_mentions,
        "no_punctuation": remove_punctuation,
        "no_digits": remove_digits,
        "plain_words": lambda text: join_words(extract_plain_words(text)),
        "expanded": lambda text: fix_abbreviations(text, cleaner.rules),
    }
    text = F.col("text")
    for name, step in steps.items():
        posts, text = posts.withColumn(name, step(text)), F.col(name)
    filtered = cleaner.without_stopwords(
        posts.withColumn("cleaned", split_words(text)), "cleaned"
    )
    return filtered.withColumn("cleaned", join_words(F.col("cleaned")))


def find_abbreviation_changes(
    posts: DataFrame, lexicon: DataFrame, rules: Sequence[Rule] = ABBREVIATIONS
) -> DataFrame:
    """Find words in ``text`` that the rules rewrite. Lexicon words are likely false positives."""
    words = extract_clean_words(F.col("text"))
    changed = F.filter(
        words, lambda w: may_need_expansion(w, rules) & (expand_word(w, rules) != w)
    )
    return (
        _count_occurrences_and_posts(posts, changed)
        .join(lexicon.select("word", F.lit(True).alias("listed")), "word", "left")
        .select(
            "word",
            expand_word(F.col("word"), rules).alias("replacement"),
            "occurrences",
            "posts",
            F.col("listed").isNotNull().alias("in_lexicon"),
        )
    )


def lost_words(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find words in ``text`` dropped by the first stage's plain-word filter, with the ``reason``.

    ``letters`` holds only the word's a-z characters. If that value is long enough and in the
    lexicon, a real word was lost (e.g. one with an emoji attached) and the row is marked
    ``recoverable``.
    """
    tokens = F.explode(F.split(lowercase_and_remove_urls(F.col("text")), " ")).alias(
        "piece"
    )
    word, letters = F.col("word"), F.col("letters")
    reason = (
        F.when(word == letters, "short")
        .when(letters == "", "foreign")
        .otherwise("mixed")
    )
    known_words = lexicon.filter(F.length(word) >= 3).selectExpr(
        "word AS letters", "true AS recoverable"
    )
    return (
        posts.select(tokens)
        .groupBy("piece")
        .count()
        .select(
            F.explode(
                split_words(remove_mentions_punctuation_digits(F.col("piece")))
            ).alias("word"),
            "count",
        )
        .filter(F.array_size(extract_plain_words(word)) == 0)
        .groupBy("word")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("letters", F.regexp_replace(word, "[^a-z]+", ""))
        .join(known_words, "letters", "left")
        .select("word", reason.alias("reason"), "occurrences", "letters", "recoverable")
        .fillna(False)
    )


def slang_rule_usage(posts: DataFrame, slang_rules: DataFrame) -> DataFrame:
    """Return each slang rule with its ``status`` and how often its term occurs in ``text``.

    A rule is 'unmatchable' if its term isn't a single lowercase word, 'undecided' if it has no
    expansion, 'unused' if no post contains the term, and otherwise 'active'.
    """
    stripped_text = remove_mentions(lowercase_and_remove_urls(F.col("text")))
    tokens = F.regexp_extract_all(stripped_text, F.lit(f"{WORD_CHAR}+"), 0)
    usage = _count_occurrences_and_posts(posts, tokens).withColumnRenamed(
        "word", "term"
    )
    term = F.col("term")
    status = (
        F.when(~is_single_word(term) | (term != F.lower(term)), "unmatchable")
        .when(F.col("expansion").isNull(), "undecided")
        .when(F.col("posts").isNull(), "unused")
        .otherwise("active")
    )
    return (
        slang_rules.join(usage, "term", "left")
        .select(term, "expansion", status.alias("status"), "occurrences", "posts")
        .fillna(0)
    )


def _count_occurrences_and_posts(posts: DataFrame, words: Column) -> DataFrame:
    """Count each word's occurrences and the posts that contain it.

    Each post's distinct words are appended to its full word list so one aggregation computes both.
    """
    is_occurrence = F.col("position") < F.col("length")
    words_with_distinct = F.concat("words", F.array_distinct("words"))
    return (
        evaluate_once(posts, "words", words)
        .withColumn("length", F.array_size("words"))
        .select("length", F.posexplode(words_with_distinct).alias("position", "word"))
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("posts"),
        )
    )
