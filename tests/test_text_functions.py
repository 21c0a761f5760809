"""Test the column functions on hand-computed examples and generated text.

All posts, names and addresses are synthetic.
"""

import re
from datetime import date, datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import COMMON_WORDS, EDGE_CASE_FRAGMENTS, SEPARATORS
from tests.support import create_df, rows
from wordwash.functions import arrays, cleaning, features, text, times
from wordwash.functions.abbreviations import (
    ABBREVIATIONS,
    Match,
    Rule,
    fix_abbreviations,
)

EXAMPLES = {
    cleaning.remove_features: {
        "See https://www.abc.com/x/y?q=1 now": "see now",
        "visit http://localhost:8080/x today": "visit httplocalhostx today",
        "hi @joe_b99 mail ann@site.org": " mail annorg",
        "well-known fact, isn't it": "wellknown fact isnt",
        "room 101 2day x2y ab٣cd": "room day abcd",
        "café naïve plain": " plain",
        "tab\there\xa0nbsp": "tab here nbsp",
        " lead x tail ": "lead tail",
        "abc\x7fdef 😀 ok": "",
        "   \t ": "",
    },
    fix_abbreviations: {
        "thats wth wtf sux": "that is what the hell what the fuck sucks",
        "ive ya id im u r k": "i have yeah i would i am you are OK",
        "cant dont wont stop": "can not do not will not stop",
        "nooo cooo coo cool coool co": "no cool cool cool coool co",
        "RT art support heart rt.": "a suppo hea .",
        "rtrt omgwtfbbq": "rt omgwhat the fuckbbq",
        "u.s. r&b k-pop": "you.s. are&b OK-pop",
        "éu u_ u2 arté X": "éu u_ u2 arté x",
        " inner \t space\xa0": "inner \t space",
    },
    cleaning.remove_stopwords: {
        "The the the, cat": "The the, cat",
        "don't we'll she's": "we'll",
        "tab\there\xa0nbsp": "tab nbsp",
        " the ": "",
    },
    cleaning.clean_text: {
        "Thats WTH, wtf?! sux": "hell fuck sucks",
        "ive ya id im u r k": "",
        "dont dont stop": "stop",
        "RT @ann: art support heart part": "suppo hea pa",
        "http://www x.org stays": "stays",
    },
    cleaning.remove_links: {"a http://www.x.org/p/ b https://x.co.uk": "a  b .uk"},
    cleaning.remove_mentions: {"@ann, @é_1 @ x": ",  @ x"},
    cleaning.remove_punctuation: {"a-b_c… (d)!": "abc… d"},
    cleaning.remove_digits: {"a1٣b²": "ab²"},
    text.strip_non_ascii: {"café é \x00\x01\t~\x7f😀": "caf e \x01\t~", "é": ""},
    text.check_blanks: {
        " \t\x1c　": "True",
        "": "False",
        "​": "False",
        " a\n": "False",
    },
    text.trim_space: {"\xa0 a  b \n ": "a  b", " ": "", "a ": "a"},
    text.split_words: {" a\xa0b​c ": ("a", "b​c"), "": ()},
    text.split_at_ascii_space: {" a  b\xa0c\x0bB ": ("a", "b\xa0c", "B")},
    features.link_hosts: {
        "HTTP://www.A.org/x http://b.c.d": ("www.a.org", "b.c"),
        "none": (),
    },
    features.mentions: {"@Ann @ann x@y.org": ("ann", "ann", "y"), "@": ()},
    features.hashtags: {"#Tea##café #": ("tea", "café"), "none": ()},
}


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(function(F.col("value"))))]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_matches_examples_and_propagates_null(spark, function):
    examples = {**EXAMPLES[function], None: None}
    assert dict(zip(examples, apply(spark, function, examples))) == examples


def test_is_blank_matches_python_isspace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    flags = apply(spark, text.is_blank, characters)
    assert flags == [character.isspace() for character in characters]


def test_custom_abbreviation_rules(spark):
    rules = (
        Rule("gr8", "great"),
        Rule("yay", "yes", Match.STRETCHED),
        Rule("z", "$\\", Match.ENDING),
    )
    actual = apply(
        spark,
        lambda value: fix_abbreviations(value, rules),
        ["Gr8 yayyy catz, support"],
    )
    assert actual == ["great yes cat$\\, support"]


def test_abbreviation_rules_can_be_omitted(spark):
    non_suffix_rules = [
        rule for rule in ABBREVIATIONS if rule.match is not Match.ENDING
    ]
    assert apply(
        spark,
        lambda v: cleaning.clean_text(v, [], non_suffix_rules),
        ["the support sux"],
    ) == ["the support sucks"]
    assert apply(spark, lambda value: fix_abbreviations(value, []), [" U sux"]) == [
        "u sux"
    ]


def test_long_texts_are_cleaned_without_truncation(spark):
    texts = [
        "http://a.b" + "/x" * 200_000 + " end",
        " " * 300_000 + "end",
        "word " * 200_000 + "end",
    ]
    cleaned = apply(spark, cleaning.clean_text, texts)
    assert [len(result) for result in cleaned] == [3, 3, 1_000_003]
    assert apply(spark, fix_abbreviations, ["a" + " " * 300_000 + "u "])[0].endswith(
        " you"
    )


def test_word_array_functions(spark):
    word_arrays = [["b", "a", "b", "b"], ["c"], []]
    counts = apply(spark, arrays.word_tallies, word_arrays, "array<string>")
    assert [[tuple(entry.values()) for entry in row] for row in counts] == [
        [("a", 1), ("b", 3)],
        [("c", 1)],
        [],
    ]
    positions = apply(spark, arrays.word_positions, word_arrays, "array<string>")
    assert [entry["positions"] for entry in positions[0]] == [[2], [1, 3, 4]]
    pairs = apply(spark, arrays.adjacent_pairs, word_arrays, "array<string>")
    assert ["".join(pair.values()) for row in pairs for pair in row] == [
        "ba",
        "ab",
        "bb",
    ]


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 0, 30),
        None,
    ]
    days = [date(2024, 3, 1), date(1969, 12, 31), None]
    hours = [datetime(2024, 3, 1, 23), datetime(1969, 12, 31), None]
    assert apply(spark, times.utc_day, timestamps, "timestamp") == days
    assert apply(spark, times.utc_hour, timestamps, "timestamp") == hours


GENERATED_TEXT = st.lists(
    st.sampled_from(COMMON_WORDS + EDGE_CASE_FRAGMENTS + SEPARATORS * 3)
    | st.text("arkntow@#:/._ 1É\n", max_size=4)
).map("".join)
