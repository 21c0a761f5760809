"""Part-of-speech filtering and lemmatization using a lexicon of ``word, tag, lemma``.

A lexicon has one entry per word. See :mod:`wordwash.models.tagger` for context-aware tagging.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.grammar import (
    join_content_words,
    is_content_tag,
    is_verb_tag,
    replace_words,
    word_class,
)
from wordwash.functions.text import (
    join_words,
    replace_suffix,
    split_at_ascii_space,
    split_words,
    strip_non_ascii,
)
from wordwash.functions.times import utc_day
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import column, evaluate_once, join_aggregate
from wordwash.operators.lookup import WordLookup

# Regular English inflections as (inflected suffix, base suffix), keyed by the tag's first letter.
SUFFIX_RULES = {
    "N": (
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ),
    "V": (
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
}


def pos_filter(rows: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Keep only the words of a text that the lexicon tags as noun, adjective or verb."""
    tag_lookup = WordLookup(
        lexicon.filter(is_content_tag(F.col("tag"))).withColumn("value", F.col("tag"))
    )
    tagged_df = tag_lookup.attach(_with_split_words(rows, text), "_words", "_tags")
    filtered_text = join_content_words(F.col("_words"), F.col("_tags"))
    return tagged_df.withColumn(text, filtered_text).drop("_words", "_tags")


def lemmatize(
    rows: DataFrame, lexicon: DataFrame, text: str = "text", into: str = "lemm_text"
) -> DataFrame:
    """Add a text column with each word replaced by its lemma. Unknown words are left unchanged."""
    lemma_lookup = WordLookup(
        lexicon.withColumn("value", F.nullif(_lemma_or_word(), F.col("word")))
    )
    enriched_df = lemma_lookup.attach(
        _with_split_words(rows, text), "_words", "_lemmas"
    )
    lemmatized_text = join_words(replace_words(F.col("_words"), F.col("_lemmas")))
    return enriched_df.withColumn(into, lemmatized_text).drop("_words", "_lemmas")


def lemmatize_with_suffix_rules(
    rows: DataFrame,
    lexicon: DataFrame,
    inflections: DataFrame,
    text: str = "text",
    into: str = "lemm_text",
) -> DataFrame:
    """Lemmatize like :func:`lemmatize`, with fallbacks for words that have no lemma in the lexicon.

    Such words fall back to their shortest lemma in ``inflections``, then to the shortest known
    lemma produced by :data:`SUFFIX_RULES`; ``by_rule`` counts the latter. A tagged word is matched
    only as a verb or only as a noun. Inflected forms are precomputed by applying the rules in
    reverse to the lexicon, so the input needs a single lookup and can be a streaming DataFrame.
    """
    inflected_forms = (
        F.when(
            F.col("tag").startswith(tag_prefix),
            F.struct(
                replace_suffix(F.col("lemma"), base_suffix, suffix),
                F.lit(tag_prefix.lower()),
            ),
        )
        for tag_prefix, rules in SUFFIX_RULES.items()
        for suffix, base_suffix in rules
    )
    regular_df = lexicon.select(
        F.inline(F.array(*inflected_forms)).alias("word", "word_class"), "lemma"
    )
    irregular_df = inflections.select(regular_df.columns).filter(
        F.col("word_class").isin("n", "v")
    )
    matches_tag = F.col("tag").isNull() | (
        is_verb_tag(F.col("tag")) == (F.col("word_class") == "v")
    )
    best_match = F.min(F.struct("resort", F.length("lemma"), "lemma"))
    lookup_value = F.struct(
        best_match["lemma"].alias("lemma"), (best_match["resort"] == 2).alias("by_rule")
    )
    lemma_lookup = WordLookup(
        irregular_df.withColumn("resort", F.lit(1))
        .union(regular_df.withColumn("resort", F.lit(2)))
        .join(lexicon.select("word", "tag"), "word", "left")
        .filter(matches_tag)
        .select("word", "lemma", "resort")
        .union(lexicon.select("word", "lemma", F.lit(0)))
        .filter(F.col("word").isNotNull() & (F.col("lemma") != ""))
        .groupBy("word")
        .agg(lookup_value.alias("value"))
    )
    enriched_df = lemma_lookup.attach(
        _with_split_words(rows, text), "_words", "_lemmas"
    )
    lemmatized_text = join_words(replace_words(F.col("_words"), F.col("_lemmas.lemma")))
    by_rule_count = F.array_size(
        F.filter("_lemmas", lambda lemma: lemma["by_rule"])
    ).cast("long")
    return enriched_df.withColumns(
        {into: lemmatized_text, "by_rule": by_rule_count}
    ).drop("_words", "_lemmas")


class ContentLemmatizer:
    """Full text pipeline: strip non-ASCII characters, clean, keep content words and lemmatize."""

    def __init__(self, cleaner: Cleaner, lexicon: DataFrame):
        self._cleaner = cleaner
        self._lemmas = WordLookup(_content_lemma_lookup(lexicon))

    def apply(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``lemm_text`` and drop posts with no remaining words."""
        tokenized_df = self._cleaner.with_words(
            posts, strip_non_ascii(F.col("text"))
        ).drop("text")
        return (
            self._lemmas.attach(tokenized_df, "words", "lemm_text")
            .withColumn("lemm_text", join_words(F.col("lemm_text")))
            .filter(F.col("lemm_text") != "")
            .drop("words")
        )


def count_content_lemmas(
    posts: DataFrame, cleaner: Cleaner, lexicon: DataFrame
) -> DataFrame:
    """Count the words that :class:`ContentLemmatizer` would produce.

    Aggregating before the join means each distinct word is looked up only once.
    """
    return (
        cleaner.count_words(posts.select(strip_non_ascii(F.col("text")).alias("text")))
        .join(_content_lemma_lookup(lexicon), "word")
        .select(F.explode(split_at_ascii_space(F.col("value"))).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def word_class_rollup(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count words, distinct lemmas and posts by day and word class, with 'all' subtotal rows."""
    lookup_value = F.struct(
        word_class(F.col("tag")).alias("word_class"), _lemma_or_word().alias("lemma")
    )
    enriched_df = WordLookup(lexicon.withColumn("value", lookup_value)).attach(
        posts, "words", "readings"
    )
    classes = F.transform(
        "readings", lambda entry: F.nvl(entry["word_class"], F.lit("unknown"))
    )
    lemmas = replace_words(F.col("words"), F.col("readings")["lemma"])

    # Append one null-lemma marker per distinct word class in the post. This turns distinct post
    # counts into sums and avoids shuffling post IDs.
    entries = F.arrays_zip(F.concat(classes, F.array_distinct(classes)), lemmas)
    day = F.nvl(utc_day(F.col("posted_at")).cast("string"), F.lit("undated"))
    lemma_counts = (
        enriched_df.select(
            day.alias("day"), F.posexplode(entries).alias("position", "entry")
        )
        .select("day", "position", "entry.*")
        .toDF("day", "position", "word_class", "lemma")
        .groupBy("day", "word_class", "lemma")
        .agg(
            F.count("lemma").alias("words"),
            F.count_if(F.col("lemma").isNull()).alias("class_posts"),
            F.count_if(F.col("position") == 0).alias("all_posts"),
        )
    )
    is_all_classes = F.grouping("word_class") == 1
    return (
        lemma_counts.cube("day", "word_class")
        .agg(
            F.sum("words").alias("words"),
            F.count_distinct("lemma").alias("lemmas"),
            F.when(is_all_classes, F.sum("all_posts"))
            .otherwise(F.sum("class_posts"))
            .alias("posts"),
        )
        .fillna("all")
    )


def lexicon_gaps(word_counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words and counts, suggesting the shortest matching known lemma."""
    candidates = [
        F.struct(
            F.lit(tag_prefix).alias("initial"),
            replace_suffix(F.col("word"), suffix, base_suffix).alias("lemma"),
        )
        for tag_prefix, rules in SUFFIX_RULES.items()
        for suffix, base_suffix in rules
    ]
    valid_candidates = F.filter(
        F.array(*candidates), lambda candidate: candidate["lemma"] != ""
    )
    known_lemmas = lexicon.select(
        F.substring("tag", 1, 1).alias("initial"),
        "lemma",
        F.col("lemma").alias("known"),
    )
    unmatched_df = word_counts.join(lexicon, "word", "anti").select(
        "word", "count", F.inline_outer(valid_candidates)
    )
    return (
        join_aggregate(
            unmatched_df, known_lemmas.distinct(), ["initial", "lemma"], "left"
        )
        .groupBy("word", "count")
        .agg(shortest_word(F.col("known")).alias("suggested_lemma"))
    )


def most_frequent_tags(sentences: DataFrame) -> DataFrame:
    """Return the count and most frequent tag per tagged word in ``tokens``: ``word, seen, tag``."""
    top_tag = F.min(F.struct(-F.col("count"), "tag"))["tag"]
    return (
        sentences.select(F.inline("tokens"))
        .dropna()
        .groupBy("word", "tag")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("seen"), top_tag.alias("tag"))
    )


def shortest_word(word: Column) -> Column:
    """Aggregate to the shortest non-null word, breaking ties by code point order."""
    return F.min(
        F.when(word.isNotNull(), F.struct(F.length(word), word.alias("word")))
    )["word"]


def _lemma_or_word() -> Column:
    return F.when(F.col("lemma") != "", F.col("lemma")).otherwise(F.col("word"))


def _content_lemma_lookup(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter(is_content_tag(F.col("tag"))).select(
        "word", _lemma_or_word().alias("value")
    )


def _with_split_words(rows: DataFrame, text: str) -> DataFrame:
    return evaluate_once(rows, "_words", split_words(column(text)))
