import math
import random
import re

import pytest

from tests.llm.corpora import (
    assert_native_plan,
    replace_random_words,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from wordwash.llm import licenses, queries, scan_licenses
from wordwash.llm.license_templates import TEMPLATES


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_matches(docs, templates):
    """Compare each template against every sliding window sized for that template."""
    best_scores = {}
    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for name, template_text in templates:
            template_shingles = set(shingles(template_text))
            stride = 2 ** math.ceil(
                math.log2(len(template_shingles) + len(template_shingles) // 4)
            )
            for start in (
                range(0, len(doc_shingles), stride)
                if template_shingles.intersection(doc_shingles)
                else ()
            ):
                containment = len(
                    template_shingles.intersection(
                        doc_shingles[start : start + 2 * stride]
                    )
                ) / len(template_shingles)
                if containment >= best_scores.get((doc_id, name), 0.8):
                    best_scores[doc_id, name] = containment
    return [(*key, containment) for key, containment in best_scores.items()]


def test_scan_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [
        (f"of-{num_words}", prose(2_000 + num_words, num_words))
        for num_words in (3, 7, 12, 40, 300)
    ]
    docs = []
    for doc_id in range(150):
        template_text = rng.choice(templates)[1]
        notice = replace_random_words(
            template_text, doc_id, rng.randint(0, 1 + len(template_text.split()) // 10)
        )
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id)} {notice} {prose(500 + doc_id, doc_id % 7)}",
            )
        )
    matches_df = scan_licenses(create_texts_df(spark, docs), templates)
    assert_native_plan(matches_df)
    expected = brute_force_matches(docs, templates)
    assert_rows_equal(matches_df.drop("first_word"), expected)
    assert len(expected) < len(docs) and {0.8, 1.0} < {
        containment for *_, containment in expected
    }


def test_edge_cases(spark):
    docs = [
        *[
            (0, None),
            (1, ""),
            (2, "rights reserved"),
            (None, "ALL RIGHTS\n * RESERVED."),
        ],
        *[(3, "(c) Us. All rights reserved. All rights reserved.")] * 2,
        (4, prose(0, 200_000) + " Released under the MIT license"),
        (5, "GNU General Public License, version 2, or CC BY-SA 4.0"),
        (6, f"GNU General Public License {prose(1, 40)} Public License, version 3"),
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (None, all_rights_reserved, 0),
        (3, all_rights_reserved, 2),
        (4, "MIT", 200_001),
    ]
    expected += [(5, "GPL-2.0", 0), (5, "CC-BY-SA-4.0", 7)]
    assert_rows_equal(
        scan_licenses(with_conflicting_columns(create_texts_df(spark, docs))).drop(
            "containment"
        ),
        expected,
    )


def test_empty_input_and_invalid_templates(spark):
    assert rows(scan_licenses(create_texts_df(spark, []))) == []
    for templates in ([], [("short", "two words")], [("missing", None)]):
        with pytest.raises(ValueError, match="3 words or more"):
            scan_licenses(create_texts_df(spark, []), templates)


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.5])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    num_bands = licenses.bands_needed(similarity, 1e-6)
    band_miss_prob = 1 - similarity**licenses.ROWS_PER_BAND
    assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_job_matches_brute_force(spark, medium):
    expected = brute_force_matches(
        rows(medium.sql("SELECT doc_id, text FROM documents")), TEMPLATES
    )
    assert len({name for _, name, _ in expected}) >= 5
    assert_rows_equal(
        queries.find_licenses(spark, medium.path).drop("first_word"), expected
    )
