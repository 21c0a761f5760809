import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import pytest

from tests.llm.corpora import prose, create_texts_df, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from wordwash.llm import drop_repeated_lines, queries, repeated_runs, suffix_array
from wordwash.operators import execution


def non_blank_lines(text):
    lines = enumerate((text or "").split("\n"))
    return [
        (line_no, line.strip(" \t\r\f\v"))
        for line_no, line in lines
        if line.strip(" \t\r\f\v")
    ]


def brute_force_runs(docs, min_lines, min_chars, min_docs=3):
    """Yield repeated runs, using brute force to find the longest earlier match at each line."""
    seen_suffixes = defaultdict(list)
    doc_freq = Counter(
        line for _, text in docs for line in {s for _, s in non_blank_lines(text)}
    )
    for doc_id, text in sorted(docs):
        lines, run_end = non_blank_lines(text), 0
        for index, (line_no, line) in enumerate(lines):
            suffix = [content for _, content in lines[index:]]
            length = max(
                (len(commonprefix([suffix, other])) for other in seen_suffixes[line]),
                default=0,
            )
            if sum(map(len, suffix[:length])) < min_chars:
                length = next(
                    (n for n in range(length) if doc_freq[suffix[n]] < min_docs), length
                )
            if length >= min_lines and index + length > run_end:
                run_end = index + length
                yield doc_id, line_no, lines[run_end - 1][0], length, sum(
                    map(len, suffix[:length])
                )
            seen_suffixes[line].append(suffix)


def brute_force_texts(docs, min_lines=1, min_chars=50):
    removed_lines = defaultdict(set)
    for doc_id, first_line, last_line, *_ in brute_force_runs(
        docs, min_lines, min_chars
    ):
        removed_lines[doc_id].update(range(first_line, last_line + 1))
    return [
        (
            i,
            "\n".join(
                s for n, s in enumerate(text.split("\n")) if n not in removed_lines[i]
            ),
            len(removed_lines[i]),
        )
        for i, text in docs
    ]


def test_suffixes_are_sorted_and_matched_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BLOCK", 7)
    monkeypatch.setattr(suffix_array, "BLOCKS_PER_MERGE", 9)
    rng = random.Random(0)
    sequences = [
        rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 30)) for _ in range(40)
    ]
    sequences += [
        [0] * 25,
        [0] * 20 + [1],
        [0] * 23 + [2],
        sequences[0],
        sequences[1][2:] + [1],
    ]
    symbols, suffixes = [], {}
    for sequence_id, sequence in enumerate(sequences):
        start = 100 * sequence_id
        for offset, symbol in enumerate(sequence):
            symbols.append((start + offset, start, start + len(sequence), symbol))
            suffixes[start + offset] = sequence[offset:]

    def lcp_length(left, right):
        return len(commonprefix([suffixes[left], suffixes[right]]))

    symbols = create_df(spark, symbols, "place long, start long, end long, symbol long")
    suffix_array_df, num_suffixes = suffix_array.build_suffix_array(
        symbols, execution.materialize
    )
    ranks, positions, lcps = zip(*sorted(rows(suffix_array_df)))
    assert ranks == tuple(range(num_suffixes))
    assert [suffixes[pos] for pos in positions] == sorted(suffixes.values())
    assert lcps == (0, *(lcp_length(*pair) for pair in pairwise(positions)))

    matches = rows(
        suffix_array.longest_earlier_matches(
            suffix_array_df, num_suffixes, execution.materialize
        )
    )
    expected_lengths = {
        p: max((lcp_length(p, q) for q in suffixes if q < p), default=0)
        for p in suffixes
    }
    assert sorted(match[:2] for match in matches) == [
        item for item in expected_lengths.items() if item[1]
    ]
    assert all(
        source < pos and lcp_length(pos, source) == length
        for pos, length, source in matches
    )


@pytest.mark.parametrize("min_docs", [3, 47, 1_000])
def test_runs_match_brute_force_and_reference_earlier_occurrence(
    spark, monkeypatch, min_docs
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    rng = random.Random(1)
    boilerplate = ["}", "", "  menu\r", "menu", "a longer line of text", "another one"]
    docs = [
        (
            doc_id,
            "\n".join(
                rng.choice([*boilerplate * 2, prose(rng.random(), 2)])
                for _ in range(14)
            ),
        )
        for doc_id in range(-5, 45)
    ]
    runs_df = repeated_runs(
        create_texts_df(spark, docs), min_lines=2, min_chars=12, min_docs=min_docs
    )
    expected = list(brute_force_runs(docs, 2, 12, min_docs))
    assert_rows_equal(runs_df.drop("source_doc_id", "source_line"), expected)

    def get_run_lines(doc_id, first_line, length):
        return [
            line for n, line in non_blank_lines(dict(docs)[doc_id]) if n >= first_line
        ][:length]

    for doc_id, first_line, _, length, _, *source in rows(runs_df):
        assert source < [doc_id, first_line] and get_run_lines(
            *source, length
        ) == get_run_lines(doc_id, first_line, length)


def test_removes_short_lines_shared_by_several_documents(spark):
    # Synthetic pages with boilerplate lines.
    cases = [
        (0, "a\nYes.\nSign in\nNo.\nb\nOh.", "a\nYes.\nSign in\nNo.\nb\nOh."),
        (1, "c\nSign in\nd\n Sign in\r\ne", "c\nd\ne"),
        (2, "f\nYes.\nSign in\nNo.\ng", "f\nYes.\nNo.\ng"),
        *[(3, "h\nOh.\ni\nOh.\nj", "h\nOh.\ni\nOh.\nj")] * 3,
    ]
    result_df = drop_repeated_lines(
        create_texts_df(spark, (case[:2] for case in cases))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(i, text) for i, _, text in cases]
    )


def test_edge_cases(spark):
    long_line, short_line = "e" * 50, "s" * 49
    cases = [
        (
            0,
            f"{long_line}\n}}\nown\n{short_line}",
            f"{long_line}\n}}\nown\n{short_line}",
        ),
        (1, f"top\n{long_line}\n\n}}\n\nend\n}}", "top\n\nend\n}"),
        (2, short_line, short_line),
        (3, f"  {long_line}\r", ""),
        (4, None, None),
        (5, "", ""),
        *[(6, f"{'r' * 60}\n{long_line}", "r" * 60)] * 2,
        (None, long_line, long_line),
        (7, "\n".join(["again"] * 5_000), "again"),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, (case[:2] for case in cases))
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "lines_removed"]
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed"),
        [(i, t, "mine") for i, _, t in cases],
    )


def test_empty_input(spark):
    assert rows(drop_repeated_lines(create_texts_df(spark, []))) == []


def test_job_matches_brute_force(spark, medium):
    docs = rows(medium.sql("SELECT doc_id, text FROM documents"))
    doc_pairs = zip(docs, brute_force_texts(docs))
    expected = [
        (*deduped, len(original[1]) - len(deduped[1]))
        for original, deduped in doc_pairs
    ]
    assert_rows_equal(queries.deduplicate_lines(spark, medium.path), expected)
