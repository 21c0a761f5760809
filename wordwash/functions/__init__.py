"""Column functions built from native Spark expressions, for batch and streaming DataFrames.

Functions return null for null input unless documented otherwise.
"""

from wordwash.functions.abbreviations import (
    ABBREVIATIONS,
    Match,
    Rule,
    fix_abbreviations,
)
from wordwash.functions.cleaning import (
    clean_text,
    remove_digits,
    remove_features,
    remove_links,
    remove_mentions,
    remove_punctuation,
    remove_stopwords,
)
from wordwash.functions.features import hashtags, link_hosts, mentions
from wordwash.functions.stopwords import ENGLISH_STOPWORDS
from wordwash.functions.text import (
    check_blanks,
    is_blank,
    split_words,
    strip_non_ascii,
    trim_space,
)

__all__ = [
    "ABBREVIATIONS",
    "ENGLISH_STOPWORDS",
    "Match",
    "Rule",
    "clean_text",
    "hashtags",
    "is_blank",
    "link_hosts",
    "mentions",
    "remove_digits",
    "remove_links",
    "remove_mentions",
    "remove_punctuation",
    "split_words",
    "trim_space",
]
