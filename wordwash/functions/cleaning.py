"""Text cleaning stages, available individually or as one combined expression."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwash.functions.abbreviations import (
    ABBREVIATIONS,
    Rule,
    expand_word,
    may_need_expansion,
)
from wordwash.functions.arrays import is_among, let
from wordwash.functions.patterns import (
    DIGIT,
    LINK,
    MENTION,
    PLAIN_WORD,
    PUNCTUATION,
    WHITESPACE,
    WORD_CHAR,
)
from wordwash.functions.stopwords import ENGLISH_STOPWORDS
from wordwash.functions.text import join_words, split_words

# Matches mentions, punctuation and digits in one scan; "@" also consumes the name after it.
_MENTION_MARK_OR_DIGIT = rf"[{PUNCTUATION}{DIGIT}](?:(?<=@){WORD_CHAR}+)?"


def remove_links(text: Column) -> Column:
    """Remove URLs from lowercase text. Query strings and extra host labels are not removed."""
    return F.regexp_replace(text, LINK, "")


def remove_mentions(text: Column) -> Column:
    """Remove every ``@name``, including the first host label of an email address."""
    return F.regexp_replace(text, MENTION, "")


def remove_punctuation(text: Column) -> Column:
    """Remove ASCII punctuation without inserting spaces, so "well-known" becomes one word."""
    return F.regexp_replace(text, PUNCTUATION, "")


def remove_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(text, DIGIT, "")


def extract_plain_words(text: Column) -> Column:
    """Extract the words that consist solely of three or more letters a-z."""
    return F.regexp_extract_all(text, F.lit(PLAIN_WORD), 0)


def lowercase_and_remove_urls(text: Column) -> Column:
    """Lowercase the text and remove URLs (steps 1-2). No later step matches across a space."""
    return F.when(text.contains("://"), remove_links(F.lower(text))).otherwise(
        F.lower(text)
    )


def remove_mentions_punctuation_digits(text_without_urls: Column) -> Column:
    """Remove mentions, punctuation and digits in one scan (steps 3-5)."""
    return F.regexp_replace(text_without_urls, _MENTION_MARK_OR_DIGIT, "")


def extract_remaining_words(text_without_urls: Column) -> Column:
    """Apply :func:`remove_mentions_punctuation_digits` and extract the plain words.

    Expects the output of :func:`lowercase_and_remove_urls`.
    """
    return extract_plain_words(remove_mentions_punctuation_digits(text_without_urls))


def extract_clean_words(text: Column) -> Column:
    """Extract plain words after removing URLs, mentions, punctuation and digits (stage 1)."""
    return extract_remaining_words(lowercase_and_remove_urls(text))


def expansion(word: Column, rules: Sequence[Rule] = ABBREVIATIONS) -> Column:
    """Apply the rules to one lowercase word, returning an array of words."""
    return F.when(
        may_need_expansion(word, rules), _expand_to_words(word, rules)
    ).otherwise(F.array(word))


def expand_words(words: Column, rules: Sequence[Rule] = ABBREVIATIONS) -> Column:
    """Expand each abbreviation in an array of lowercase words (stage 2)."""
    return F.flatten(F.transform(words, lambda word: expansion(word, rules)))


def drop_stopwords(
    words: Column, stopwords: Iterable[str] = ENGLISH_STOPWORDS
) -> Column:
    """Remove exact stopword matches from an array of words (stage 3)."""
    return F.filter(words, lambda word: ~is_among(word, stopwords))


def remove_features(text: Column) -> Column:
    """Remove URLs, mentions, punctuation and digits, and join the remaining plain words (stage 1).

    The result has a leading space if the first word was dropped and a later one was kept.
    """
    stripped = remove_mentions_punctuation_digits(lowercase_and_remove_urls(text))
    prefix = F.when(stripped.rlike(rf"\A{WHITESPACE}*+{PLAIN_WORD}"), "").otherwise(" ")
    return F.rtrim(F.concat(prefix, join_words(extract_plain_words(stripped))))


def remove_stopwords(
    text: Column, stopwords: Iterable[str] = ENGLISH_STOPWORDS
) -> Column:
    """Remove stopwords from a string (stage 3). Matching is exact, so "The" and "the," are kept."""
    return join_words(drop_stopwords(split_words(text), stopwords))


def clean_text(
    text: Column,
    stopwords: Iterable[str] = ENGLISH_STOPWORDS,
    rules: Sequence[Rule] = ABBREVIATIONS,
) -> Column:
    """Extract clean words, then expand abbreviations and remove stopwords in one pass.

    Returns an empty string if no words remain.
    """
    stopwords = frozenset(stopwords)

    def expand_and_filter(word: Column) -> Column:
        expanded = join_words(drop_stopwords(_expand_to_words(word, rules), stopwords))
        replacement = let(expanded, lambda words: F.when(words != "", words))
        return F.when(may_need_expansion(word, rules), replacement).when(
            ~is_among(word, stopwords), word
        )

    return join_words(F.transform(extract_clean_words(text), expand_and_filter))


def _expand_to_words(word: Column, rules: Sequence[Rule]) -> Column:
    return F.array_remove(F.split(expand_word(word, rules), " "), "")
