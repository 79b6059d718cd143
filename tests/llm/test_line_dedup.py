import random
import re
from bisect import bisect_left
from os.path import commonprefix

import pytest

from gapwright.llm.line_dedup import remove_repeated_lines
from gapwright.llm.queries import documents_without_repeated_lines
from gapwright.llm.suffix_array import compute_lcp, sort_suffixes
from gapwright.llm.words import WHITE_SPACE
from gapwright.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    add_conflicting_columns,
)


def deduplicate_lines_reference(rows, min_lines, long_line):
    seen, results = set(), {}
    for doc_id, text in sort_rows_by_id({row for row in rows if None not in row}):
        lines = text.split("\n")
        non_blank_lines = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(WHITE_SPACE))
        ]
        removed_indices = set()
        for start, (_, line) in enumerate(non_blank_lines):
            for run_length in {min_lines, 1 if len(line) >= long_line else min_lines}:
                line_indices, run = zip(
                    *non_blank_lines[start : start + run_length], strict=True
                )
                if len(run) == run_length and (run_length, run) in seen:
                    removed_indices.update(line_indices)
                seen.add((run_length, run))
        remaining_lines = (
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = "\n".join(remaining_lines), len(removed_indices)
    return sort_rows_by_id(
        (doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in rows
    )


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(2)
    shared_sequence = rng.choices("abc", k=23)
    sequences = [rng.choices("ab", k=rng.randrange(1, 18)) for _ in range(25)]
    sequences += [
        shared_sequence,
        shared_sequence,
        [*shared_sequence, "a"],
        ["b", *shared_sequence, "c"],
        ["a"] * 30,
        shared_sequence[:16],
    ]
    letters = sorted(letter for sequence in sequences for letter in sequence)
    suffixes = {
        (n, start): s[start:]
        for n, s in enumerate(sequences)
        for start in range(len(s))
    }
    rows = [
        (n, 0, start, len(suffix), len(sequences[n]), bisect_left(letters, suffix[0]))
        for (n, start), suffix in suffixes.items()
    ]
    columns = ["doc_id", "text_hash", "position", "length", "sequence_length", "rank"]
    sorted_suffixes = sorted(suffixes.values())
    expected_ranks = {
        key: bisect_left(sorted_suffixes, suffix) for key, suffix in suffixes.items()
    }

    with ScratchSpace(spark) as scratch:
        symbols_df = scratch.keep(spark.createDataFrame(rows, columns))
        ranked_df = sort_suffixes(symbols_df, scratch)
        assert {
            (row.doc_id, row.position): row.rank for row in ranked_df.collect()
        } == expected_ranks
        assert sorted(compute_lcp(ranked_df, symbols_df, scratch).collect()) == [
            (rank, len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
            for rank in sorted({*expected_ranks.values()})
        ]


def test_removes_later_duplicate_runs_with_edge_case_rows(spark):
    rng = random.Random(3)
    lines = ["a", "b", " b\r", "c", "d", "e", "", "  ", "a long line of its own"]
    texts = [
        "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(rng.randrange(12))
        )
        for _ in range(60)
    ]
    texts.append("\n".join(f"line {n}" for n in range(50_000)))
    rows = [
        *enumerate(texts + AWKWARD_TEXTS),
        (-1, "x\ny\nz"),
        (-1, "x\ny\nz"),
        (-1, "q"),
    ]
    rows += [(None, "x\ny\nz"), (500, "x\ny\nz"), (500, "x\ny\nz"), (500, "p\nr\ns")]

    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "lines", "deleted", "runs", "n_removed"
    )
    result = remove_repeated_lines(documents_df, min_lines=3, long_line=20).collect()

    assert sort_rows_by_id(
        (r.doc_id, r.text, r.n_removed) for r in result
    ) == deduplicate_lines_reference(rows, 3, 20)
    assert {(row.lines, row.deleted, row.runs) for row in result} == {("own",) * 3}


def test_removed_runs_are_maximal(spark):
    rows = [(1, "a\nb\nc\n}"), (2, "x\na\n\nb\nc\ny\n}\nz\nb\nc"), (3, None), (4, "")]
    assert sort_rows_by_id(
        remove_repeated_lines(create_documents_df(spark, rows)).collect()
    ) == [
        (1, "a\nb\nc\n}", 4, 0, []),
        (2, "x\n\ny\n}\nz", 10, 5, [(1, 4), (8, 9)]),
        (3, None, 0, 0, []),
        (4, "", 1, 0, []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        remove_repeated_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
        == rows
    )


def test_query_matches_reference_and_uses_no_python_udfs(
    spark, sample, sample_texts, capsys
):
    result_df = documents_without_repeated_lines(spark, sample)
    actual = sort_rows_by_id(result_df.select("doc_id", "text", "n_removed").collect())
    assert actual == deduplicate_lines_reference(list(sample_texts.items()), 2, 20)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
