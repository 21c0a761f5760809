import zlib

import numpy as np
import pytest

from tests.llm.corpora import prose, create_texts_df, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan, rows
from wordwash.llm import fit_quality, keep_good, queries, score_quality

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate synthetic low-quality text: all caps with excessive punctuation."""
    return prose(seed, words).upper().replace(" ", "!!! $$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (prose if n % 2 else junk)(n, 150)) for n in range(120)]
    edge_case_docs = [
        docs[0],
        (None, "no id"),
        (200, None),
        (201, junk(0, 50)),
        (202, junk(1, 50)),
    ]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (200, 1),
        (201, None),
        (202, 0),
        (202, 1),
        (999, 1),
    ]
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(120)] + edge_case_labels, LABEL_SCHEMA
    )
    return fit_quality(
        with_conflicting_columns(create_texts_df(spark, docs + edge_case_docs)),
        with_conflicting_columns(labels_df),
        50,
    )


CASES = [
    (0, prose(500, 80), 1),
    (1, junk(501, 80), 0),
    (2, None, 0),
    (3, "", 0),
    (4, prose(502, 2_000) + junk(503, 100_000), 0),
    (5, junk(504, 1_000) + prose(505, 100_000), 1),
    *[(None, prose(506, 80), 1)] * 2,
]


def test_scores_full_text(spark, model):
    scored_df = score_quality(
        with_conflicting_columns(create_texts_df(spark, (case[:2] for case in CASES))),
        model,
    )
    assert_rows_equal(scored_df.select("doc_id", "text", "predicted"), CASES)
    scores = dict(rows(scored_df.select("doc_id", "score")))
    assert scores[2] == scores[3] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, (case[:2] for case in CASES))
    )
    filtered_df = keep_good(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(case[0], "mine") for case in CASES if case[2]],
    )
    assert rows(keep_good(create_texts_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_texts_df(spark, [(0, "one"), (1, "two")])
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    )
    assert_rows_equal(scored_df.select("doc_id", "score"), [(0, score), (1, score)])


def test_job_is_accurate_and_calibrated_on_held_out_rows(spark, large):
    scored_df = queries.classify_quality(spark, large.path)
    actual = rows(
        scored_df.join(queries.read(spark, large.path, "labels"), "doc_id", "left")
    )
    assert len(actual) == large.sql("SELECT doc_id FROM documents").num_rows
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in actual)
    score, predicted, label = np.array(
        [r[2:5] for r in actual if r[1] and r[4] is not None]
    ).T
    assert (predicted == label).mean() > 0.98
    assert predicted[label == 1].mean() > 0.99 and predicted[label == 0].mean() < 0.1
    assert score.mean() == pytest.approx(label.mean(), abs=0.01)
    assert ((score - label) ** 2).mean() < 0.015
