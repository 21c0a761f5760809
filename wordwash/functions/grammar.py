"""Part-of-speech tag expressions for filtering and lemmatising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwash.functions.text import join_words

# The Penn Treebank tags of content words, by word class.
CONTENT_TAGS = {
    "noun": ("NN", "NNP", "NNPS", "NNS"),
    "adjective": ("JJ", "JJR", "JJS"),
    "verb": ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ"),
}


def is_content_tag(tag: Column) -> Column:
    """Return whether the tag marks a noun, an adjective or a verb."""
    return tag.isin(
        [content_tag for tags in CONTENT_TAGS.values() for content_tag in tags]
    )


def is_verb_tag(tag: Column) -> Column:
    """Return whether a word with this tag is lemmatised as a verb rather than a noun."""
    return tag.contains("V") | tag.contains("v")


def word_class(tag: Column) -> Column:
    """Map a tag to 'noun', 'adjective', 'verb' or 'other', or to 'unknown' if it is null."""
    case_expr = F.when(tag.isNull(), "unknown")
    for name, tags in CONTENT_TAGS.items():
        case_expr = case_expr.when(tag.isin(*tags), name)
    return case_expr.otherwise("other")


def join_content_words(words: Column, tags: Column) -> Column:
    """Join the content words and pad both ends with a space; return one space if there are none."""
    content_words = F.zip_with(
        words, tags, lambda word, tag: F.when(is_content_tag(tag), word)
    )
    padding = F.array(F.lit(""))
    return join_words(F.concat(padding, content_words, padding))


def replace_words(words: Column, replacements: Column) -> Column:
    """Replace words element-wise from an equal-length array; a null replacement keeps the word."""
    return F.zip_with(replacements, words, lambda new, old: F.coalesce(new, old))
