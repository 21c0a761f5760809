from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from tests.test_lost_executors import ExecutorLossSimulator
from wordwash.llm import queries
from wordwash.operators.execution import materialize
from wordwash.sources.tables import SCHEMAS


def collect_stage_outputs(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        results.append(docs_df)
    assert all(
        result.columns == corpus_pipeline.OUTPUT_COLUMNS for result in results[:-1]
    )
    return [rows(result) for result in results]


def test_each_stage_handles_edge_cases(spark, tmp_path):
    footer = prose(1_000, 60)
    good_docs = {doc_id: prose(doc_id, 200) for doc_id in range(60)}
    # Synthetic low-quality text: all caps with excessive punctuation.
    bad_docs = {
        doc_id: prose(doc_id, 200).upper().replace(" ", "!!! ")
        for doc_id in range(60, 90)
    }
    edge_cases = [
        (100, good_docs[0]),
        (101, replace_random_words(good_docs[1], 0, 2)),
        (102, None),
        (103, ""),
        (2, good_docs[2]),
    ]
    edge_cases += [
        (104, f"{prose(104, 99)}\n{footer}"),
        (105, f"{prose(105, 99)}\n{footer}"),
    ]
    edge_cases += [(None, prose(106, 200)), (107, prose(107, 30_000))]
    input_rows = [*good_docs.items(), *bad_docs.items(), *edge_cases]
    docs = [
        (i, text, "en" if i else None, None if i == 3 else "src0", None)
        for i, text in input_rows
    ]
    labels = [(doc_id, int(doc_id in good_docs)) for doc_id in [*good_docs, *bad_docs]]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = create_df(spark, docs, SCHEMAS["documents"])
    filtered, line_deduped, near_deduped, mixed, packed = collect_stage_outputs(
        spark, docs, str(tmp_path)
    )

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert count_ids(input_rows) - count_ids(filtered) == Counter([*bad_docs, 102, 103])
    assert count_ids(filtered) - count_ids(line_deduped) == Counter([100])
    assert set(line_deduped) - set(filtered) == {
        (105, prose(105, 99), "en", "src0", len(prose(105, 99)))
    }
    assert count_ids(line_deduped) - count_ids(near_deduped) == Counter([101, 2])
    assert set(mixed) < set(near_deduped) and set(count_ids(mixed).values()) == {1, 2}
    assert count_ids(row for row in packed if row[1] == 0) == count_ids(mixed)


def test_empty_input(spark, small):
    assert (
        collect_stage_outputs(
            spark, create_df(spark, [], SCHEMAS["documents"]), small.path
        )
        == [[]] * 5
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.search_embeddings])
def test_executor_loss_does_not_change_results(spark, small, job):
    expected = rows(job(spark, small.path))
    with ExecutorLossSimulator(spark) as simulator:
        assert_rows_equal(job(spark, small.path), expected)
    assert expected and simulator.count
