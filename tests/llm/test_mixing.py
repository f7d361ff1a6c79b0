import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import has_python_operator, table, collect_sorted_tuples
from twinframe.llm import mix_to_targets, tag_topics
from twinframe.llm.mixing import TemperedShares

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING, topic STRING, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"law": 1, "sport": 1},
}


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(1), []
    for n in range(6_000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [3, 1] if source == "web" else [1, 1])[0]
        records.append(
            (n, "", source, lang, rng.choice(["law", "sport"]), rng.randint(1, 50))
        )
    return records


def compute_shares(mixed_rows, group_column, weight_column):
    totals = Counter()
    for row in mixed_rows:
        totals[row[group_column]] += (row.n_tokens or 0) * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


def test_matches_dense_iterative_proportional_fitting_and_target_marginals(spark, rows):
    mixed_df = mix_to_targets(
        table(spark, rows, DOCUMENT_SCHEMA, "key weight probability"), TARGETS, 0.3
    )
    assert not has_python_operator(mixed_df)
    mixed_rows = mixed_df.collect()

    def get_cell_index(row):
        return tuple(list(target).index(row[name]) for name, target in TARGETS.items())

    token_counts = np.zeros((3, 2, 2))
    for row in mixed_rows:
        token_counts[get_cell_index(row)] += row.n_tokens
    fitted = token_counts.copy()
    for axis, target in [*enumerate(TARGETS.values())] * 200:
        view = np.moveaxis(fitted, axis, -1)
        target_marginal = (
            np.array([*target.values()])
            / sum(target.values())
            * 0.3
            * token_counts.sum()
        )
        view *= target_marginal / view.sum(axis=(0, 1))
    expected = [(fitted / token_counts)[get_cell_index(row)] for row in mixed_rows]
    assert [row.probability for row in mixed_rows] == pytest.approx(expected, abs=1e-3)
    for name, target in TARGETS.items():
        target_shares = {
            value: share / sum(target.values()) for value, share in target.items()
        }
        assert compute_shares(mixed_rows, name, "sampled") == pytest.approx(
            target_shares, abs=0.03
        )
    assert {(row.key, row.weight) for row in mixed_rows} == {("extra", "extra")}


def test_redistributes_excess_share_from_saturated_cells(spark, rows):
    targets = {"source": TemperedShares(0), "lang": TemperedShares(0)}
    mixed_rows = mix_to_targets(
        table(spark, rows, DOCUMENT_SCHEMA), targets, 0.55
    ).collect()
    assert max(row.probability for row in mixed_rows) == 1
    for name, n_values in ("source", 3), ("lang", 2):
        actual_shares = list(compute_shares(mixed_rows, name, "probability").values())
        assert actual_shares == pytest.approx([1 / n_values] * n_values, abs=0.005)


def test_edge_case_rows(spark):
    rows = [
        (1, "a", "scarce", "en", "law", 10),
        (2, None, "unwanted", "en", "law", 10),
        (3, "", "hollow", "en", "law", 0),
        (None, "b", "rich", None, None, None),
        *[(5, "c", "rich", "en", "law", 490)] * 2,
    ]
    targets = {"source": {"scarce": 1, "rich": 1, "hollow": 1, "absent": 1}}
    mixed_df = mix_to_targets(table(spark, rows, DOCUMENT_SCHEMA), targets, 0.49)
    expected = [(1, 1), (2, 0), (3, 0), (5, 0.25), (5, 0.25), (None, 0.25)]
    assert collect_sorted_tuples(mixed_df, "doc_id", "probability") == expected
    assert (
        len(set(collect_sorted_tuples(mixed_df.filter("doc_id = 5"), "sampled"))) == 1
    )


def test_empty_table(spark):
    assert (
        mix_to_targets(
            table(spark, [], DOCUMENT_SCHEMA), {"lang": TemperedShares(0.5)}
        ).count()
        == 0
    )


def test_tags_topics_and_counts_tokens(spark):
    texts = [
        None,
        "",
        "The COURT set a price.",
        "Patient, therapy; price",
        "word " * 100_000,
    ]
    tagged_df = tag_topics(table(spark, enumerate(texts), clashing="topic n_tokens"))
    assert collect_sorted_tuples(tagged_df, "doc_id", "topic", "n_tokens") == [
        (0, "general", 0),
        (1, "general", 0),
        (2, "commerce", 5),
        (3, "health", 3),
        (4, "general", 100_000),
    ]
