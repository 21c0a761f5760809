"""Extract the URLs, mentions and hashtags that cleaning removes or reduces to plain words.

Each function returns an array of lowercase matches in order of appearance, including duplicates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwash.functions.cleaning import lowercase_and_remove_urls
from wordwash.functions.patterns import HASHTAG, LINK, MENTION


def link_hosts(text: Column) -> Column:
    """Extract the host of each URL in the text."""
    return _extract_matches(text, "://", LINK, F.lower(text))


def mentions(text: Column) -> Column:
    """Extract the names following ``@``, ignoring those inside URLs."""
    return _extract_matches(text, "@", MENTION, lowercase_and_remove_urls(text))


def hashtags(text: Column) -> Column:
    """Extract the tags following ``#``, ignoring those inside URLs."""
    return _extract_matches(text, "#", HASHTAG, lowercase_and_remove_urls(text))


def _extract_matches(
    text: Column, marker: str, pattern: str, normalized_text: Column
) -> Column:
    """Extract the first capture group of each ``pattern`` match in ``normalized_text``.

    Most texts don't contain ``marker``, so a cheap substring check lets them skip the regexes.
    """
    matches = F.regexp_extract_all(normalized_text, F.lit(pattern), 1)
    return F.when(text.contains(marker), matches).when(text.isNotNull(), F.array())
