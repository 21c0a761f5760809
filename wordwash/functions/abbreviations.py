"""Rules for expanding chat abbreviations."""

import operator
import re
from collections.abc import Sequence
from enum import Enum, auto
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordwash.functions.arrays import is_among, string_array
from wordwash.functions.patterns import WORD_CHAR
from wordwash.functions.text import trim_space


class Match(Enum):
    """How a rule's term is matched against a word."""

    WORD = auto()
    STRETCHED = auto()  # Whole word, with its last letter repeated any number of times
    ANYWHERE = auto()
    ENDING = auto()


class Rule(NamedTuple):
    """A rule that replaces ``term`` (lowercase word characters only) with ``replacement``."""

    term: str
    replacement: str
    match: Match = Match.WORD


# Built-in chat abbreviations, followed by the repost marker. The marker is also stripped from the
# end of ordinary words ("support" becomes "suppo"); pass custom rules to prevent that.
ABBREVIATIONS = (
    Rule("thats", "that is"),
    Rule("ive", "i have"),
    Rule("im", "i am"),
    Rule("ya", "yeah"),
    Rule("cant", "can not"),
    Rule("dont", "do not"),
    Rule("wont", "will not"),
    Rule("id", "i would"),
    Rule("wtf", "what the fuck", Match.ANYWHERE),
    Rule("wth", "what the hell"),
    Rule("r", "are"),
    Rule("u", "you"),
    Rule("k", "OK"),
    Rule("sux", "sucks"),
    Rule("no", "no", Match.STRETCHED),
    Rule("coo", "cool", Match.STRETCHED),
    Rule("rt", "", Match.ENDING),
)

# An uppercase letter is a safe delimiter because it cannot occur in lowercased text.
_SPLIT_MARKER = "X"


def fix_abbreviations(text: Column, rules: Sequence[Rule] = ABBREVIATIONS) -> Column:
    """Lowercase the text, expand abbreviations and trim it, leaving everything else unchanged.

    A word that matches a whole-word rule skips all other rules. For the remaining words, substring
    rules apply in order. Whole-word matches are found in one scan, regardless of the rule count.
    """
    terms_pattern = "|".join(
        re.escape(term) + ("+" if match is Match.STRETCHED else "")
        for term, _, match in rules
        if match in (Match.WORD, Match.STRETCHED)
    )
    delimited = F.lower(text)
    if terms_pattern:
        word_pattern = f"(?<!{WORD_CHAR})(?:{terms_pattern})(?!{WORD_CHAR})"
        delimited = F.regexp_replace(
            delimited, word_pattern, f"{_SPLIT_MARKER}$0{_SPLIT_MARKER}"
        )

    def expand_segment(segment: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 1, _whole_word_replacement(segment, rules)
        ).otherwise(_parts(segment, rules))

    return trim_space(
        F.array_join(F.transform(F.split(delimited, _SPLIT_MARKER), expand_segment), "")
    )


def expand_word(word: Column, rules: Sequence[Rule] = ABBREVIATIONS) -> Column:
    """Apply the rules to one lowercase word, returning a string of zero or more words."""
    return F.coalesce(_whole_word_replacement(word, rules), _parts(word, rules))


def may_need_expansion(word: Column, rules: Sequence[Rule] = ABBREVIATIONS) -> Column:
    """Check whether a rule may apply, using cheap byte comparisons with no false negatives."""
    conditions = [
        is_among(word, (rule.term for rule in rules if rule.match is Match.WORD))
    ]
    for term, _, match in rules:
        if match is Match.STRETCHED:
            conditions.append(word.startswith(term))
        elif match is Match.ANYWHERE:
            conditions.append(word.contains(term))
        elif match is Match.ENDING:
            conditions.append(word.endswith(term))
    return reduce(operator.or_, conditions)


def _whole_word_replacement(word: Column, rules: Sequence[Rule]) -> Column:
    """Return the replacement for a whole word, or null if no whole-word rule matches."""
    lookup = {
        rule.term: rule.replacement
        for rule in reversed(rules)
        if rule.match is Match.WORD
    }
    replacements = F.map_from_arrays(
        string_array(lookup), string_array(lookup.values())
    )
    replaced = F.when(is_among(word, lookup), replacements[word])
    for term, replacement, match in rules:
        if match is Match.STRETCHED:
            same_stem = F.rtrim(word, F.lit(term[-1])) == term.rstrip(term[-1])
            replaced = replaced.when(word.startswith(term) & same_stem, replacement)
    return replaced


def _parts(text: Column, rules: Sequence[Rule]) -> Column:
    for term, replacement, match in rules:
        if match is Match.ANYWHERE:
            text = F.replace(text, F.lit(term), F.lit(replacement))
        elif match is Match.ENDING:
            escaped_replacement = re.sub(r"[\\$]", r"\\\g<0>", replacement)
            text = F.regexp_replace(
                text, f"{re.escape(term)}(?!{WORD_CHAR})", escaped_replacement
            )
    return text
