import random

import pytest

from tests.llm.rows import sort_rows, has_python_operator, table, collect_sorted_tuples
from twinframe.llm import remove_repeated_lines


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ]
        duplicates = set()
        for start in range(len(non_blank) - window + 1):
            content = tuple(
                lines[line_no].strip(" \t\r")
                for line_no in non_blank[start : start + window]
            )
            if content in seen:
                duplicates.update(range(start, start + window))
            seen.add(content)
        removed = {non_blank[i] for i in duplicates}
        removed.update(
            line_no
            for i in duplicates
            if i + 1 in duplicates
            for line_no in range(*non_blank[i : i + 2])
        )
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed)
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    sample_lines = ["a", "b", " b\r", "c", "d", "é", "A", "", "  "]
    rows = [
        (n, "\n".join(rng.choices(sample_lines, k=rng.randint(0, 14))))
        for n in range(-5, 80)
    ]
    long_text = "\n".join(f"line {n % 9_000}" for n in range(20_000))
    rows += [
        (100, None),
        (101, ""),
        (102, long_text),
        (None, "a\nb\nc\nnew"),
        rows[40],
        rows[40],
    ]
    result_df = remove_repeated_lines(table(spark, rows), window)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_dedup(rows, window)


def test_merges_overlapping_windows_and_preserves_other_columns(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\na\nb")]
    result_df = remove_repeated_lines(
        table(spark, rows, clashing="key lines digest removed")
    )
    first, second = result_df.orderBy("doc_id").collect()
    assert (first.text, first.removed) == ("a\nb\nc\nd", [])
    assert (second.text, second.removed) == ("x\ny\na\nb", [(1, 5)])
    assert (second.key, second.lines, second.digest) == ("extra",) * 3
    assert not has_python_operator(result_df)


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0
