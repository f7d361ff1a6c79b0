import random
import re

import pytest

from tests.llm.rows import (
    brute_force_components,
    random_text,
    table,
    collect_sorted_tuples,
    words,
)
from twinframe.llm import jaccard, link_similar_texts
from twinframe.llm.forest import LSHForest, find_shared_nodes

RESULT_COLUMNS = ["doc_id", "n_links", "class_id", "kept"]


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower()) or [text or ""]
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic text clusters with similarities above and below the threshold.

    Also includes a transitive chain, shared boilerplate and edge-case rows.
    """
    rng, texts = random.Random(1), []

    def apply_random_edits(original, n_edits):
        copy = list(original)
        for _ in range(n_edits):
            copy[rng.randrange(len(copy))] = random_text(rng, 1)
        return copy

    for cluster_size in [150, *[2, 3, 6] * 15]:
        original = words(rng, rng.randint(60, 160))
        texts += [
            " ".join(apply_random_edits(original, rng.randint(0, 3)))
            for _ in range(cluster_size)
        ]
    chain_words = words(rng, 400)
    footer = random_text(rng, 50)
    long_text = random_text(rng, 30_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{random_text(rng, rng.randint(3, 30))}\n{footer}" for _ in range(60)]
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Él, two",
        "él two.",
        long_text,
        long_text + " more",
    ]
    records = list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))
    return records + [records[0], records[200], (None, texts[0])]


@pytest.mark.parametrize("threshold, room_size", [(0.8, 1_000), (0.8, 10), (0.5, 40)])
def test_matches_brute_force(spark, rows, threshold, room_size):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        similarity = overlap / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        return None not in (ids[i], ids[j]) and similarity >= threshold

    docs_df = table(spark, rows, clashing="key document size class_id")
    result_df = link_similar_texts(docs_df, LSHForest(threshold), room_size=room_size)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_components(
        ids, is_linked
    )
    assert set(collect_sorted_tuples(result_df, "key", "document", "size")) == {
        ("extra",) * 3
    }


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("No tile should be needed")

    monkeypatch.setattr(jaccard, "_similar", fail_if_called)
    base_text = random_text(random.Random(2), 100)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{base_text} ' || id || ' {base_text}' AS text"
    )
    assert collect_sorted_tuples(
        link_similar_texts(docs_df).groupBy("n_links", "class_id").count(), "*"
    ) == [(19_999, 0, 20_000)]


def test_uses_longest_prefixes_that_meet_recall_targets():
    forest = LSHForest(threshold=0.8, recall=0.9999)
    max_depth, *_, min_depth = forest.depths()
    assert forest.recall_at(max_depth) >= 0.9999 > forest.recall_at(max_depth + 1)
    assert (
        forest.recall_at(min_depth)
        >= forest.sparse_recall
        > forest.recall_at(min_depth + 1)
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForest(n_trees=2).depths()


def test_sparse_nodes_use_shorter_prefixes_than_dense_nodes(spark):
    forest = LSHForest(
        threshold=0.9, n_trees=1, recall=0.7, sparse_recall=0.9, sparse_size=3
    )
    assert list(forest.depths()) == [3, 2, 1]
    paths = ["abc", "axy", "bbb", "bbb", "bbc", "bbd", "bcd", "bce", "ccc"]
    items = [(bytes([n]), 1, path.encode("utf-16-be")) for n, path in enumerate(paths)]
    members_df = find_shared_nodes(
        forest, table(spark, items, "key BINARY, size INT, signature BINARY")
    )
    nodes = {
        row.key[0]: row.node.decode("utf-16-be")[1:] for row in members_df.collect()
    }
    assert nodes == {0: "a", 1: "a", 2: "bbb", 3: "bbb", 6: "bc", 7: "bc"}


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(link_similar_texts(table(spark, [])), *RESULT_COLUMNS)
        == []
    )
