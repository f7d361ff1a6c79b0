"""Similarity join and clustering of documents by the Jaccard similarity of their word shingles.

An LSH forest generates candidates. Each candidate is assigned to a single bucket with the others
that have the same leader, and buckets that share a forest node are compared in tiles. Each pair is
therefore compared at most once, however many trees propose it, and a text is shuffled once per
block it is compared against rather than once per pair. Within a tile, Jaccard similarity is exact.
"""

import re
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    xxhash64,
    zeroifnull,
)

from twinframe.llm.columns import WORD, join_findings, document_key
from twinframe.llm.forest import LSHForest, find_shared_nodes, signature
from twinframe.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    prepare_tasks,
    text_slices,
)
from twinframe.llm.tiles import compare_in_tiles, assign_link_groups, sample_per_group
from twinframe.operators.keyed import lookup, apply_bloom_filter
from twinframe.storage import save_step

_SKETCH_TYPE = pa.struct(
    {"key": pa.binary(), "size": pa.int32(), "signature": pa.binary()}
)
_ITEM_FIELDS = {"key": pa.binary(), "id": pa.int64(), "copies": pa.int64()}
_MEMBER_SCHEMA = pa.schema(_ITEM_FIELDS | {"clique": pa.int64()})

# Translation table that maps non-word UTF-8 bytes to spaces.
_NON_WORD_TO_SPACE = bytes(
    byte if re.match(WORD, chr(byte)) else ord(" ") for byte in range(256)
)

# 2^64 divided by the golden ratio, an odd number that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A text occupies one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 1_000

# Number of shared shingles (incidence matrix columns) per matrix multiplication.
_COLUMN_BATCH_SIZE = 2_048


def link_similar_texts(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = 5,
    room_size: int = 1_000,
) -> DataFrame:
    """Link documents whose `text` has a Jaccard similarity of at least `forest.threshold`.

    Adds `n_links`, the number of other rows linked directly; `class_id`, the minimum `doc_id` in
    the connected component; and `kept`, true where that is the row's own id. Every link is
    verified. A pair at the threshold is found with a probability of at least the forest's `recall`,
    and the probability increases with similarity.

    Shingles are lowercase word n-grams; a text shorter than `shingle_words` is a single shingle.
    Texts without words link only if they are equal, and null is treated as empty. Identical shingle
    sets, including duplicate rows, always link and are compared only once. Rows with a null id are
    never linked. A task holds two blocks at a time, each of about `room_size` texts, or fewer if
    the texts are long.
    """
    if min(shingle_words, room_size) < 1:
        raise ValueError("Shingles and rooms cannot be empty")
    texts = docs.filter("doc_id IS NOT NULL").select(
        document_key().alias("document"), "text"
    )
    sketch = map_texts(
        partial(_make_sketcher, forest.multipliers(), shingle_words), _SKETCH_TYPE
    )
    sketches = save_step(
        texts.withColumn("sketch", sketch).select("document", "sketch.*")
    )
    items = save_step(
        sketches.groupBy("key", "size", "signature")
        .agg(F.min("document").alias("document"), count("*").alias("copies"))
        .withColumn("id", col("document.doc_id").cast("bigint"))
    )

    node_members = save_step(find_shared_nodes(forest, items))
    home_buckets = node_members.groupBy("key").agg(
        xxhash64(F.min("leader")).alias("home")
    )
    candidate_items = save_step(home_buckets.join(items.drop("signature"), "key"))
    candidates = save_step(
        lookup(
            apply_bloom_filter(texts, candidate_items, "document"),
            candidate_items,
            ["document"],
        )
        .dropDuplicates(["key"])
        .withColumn(
            "space", expr(f"greatest(size / {_SHINGLES_PER_SLOT}, 1) / {room_size}")
        )
    )
    cliques = save_step(_find_cliques(candidates, forest.threshold, shingle_words))
    # Without the hint, Spark may broadcast the texts based on their compressed size.
    buckets = _assign_buckets(node_members, candidates, cliques).hint("shuffle_hash")
    bucketed_texts = candidates.select(*_ITEM_FIELDS, "text").join(buckets, "key")
    tile_results = compare_in_tiles(
        bucketed_texts, [], partial(_similar, forest.threshold, shingle_words)
    )

    groups = assign_link_groups(items, tile_results, cliques).filter("n_links > 0")
    doc_groups = lookup(sketches.select("key", "document"), groups, ["key"])
    findings = doc_groups.selectExpr(
        "document AS key", "group_id AS class_id", "n_links"
    ).distinct()
    class_id = coalesce("class_id", "doc_id")
    return join_findings(
        docs, document_key(), save_step(findings), sparse=True
    ).withColumns(
        {
            "class_id": class_id,
            "n_links": zeroifnull("n_links"),
            "kept": class_id.eqNullSafe(col("doc_id")),
        }
    )


def shingle_hashes(text: str, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `n_words`-word shingles in `text`."""
    words = text.lower().encode().translate(_NON_WORD_TO_SPACE).split() or [
        text.encode()
    ]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(max(len(words) - n_words + 1, 1), np.uint64)
    for offset in range(min(n_words, len(words))):
        shingles = (
            shingles ^ shingles >> 29 ^ hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
    shingles.sort()
    return _deduplicate_sorted(shingles)


def _make_sketcher(multipliers: np.ndarray, n_words: int) -> Callable[[str], tuple]:
    def compute_sketch(text: str) -> tuple[bytes, int, bytes]:
        shingles = shingle_hashes(text, n_words)
        return (
            xxhash.xxh3_128_digest(shingles),
            len(shingles),
            signature(shingles, multipliers),
        )

    return compute_sketch


def _find_cliques(candidates: DataFrame, threshold: float, n_words: int) -> DataFrame:
    """Find texts guaranteed to be pairwise similar in each `home` bucket larger than one block.

    The centroid C contains the shingles found in a majority of the sampled texts. If two sets are
    missing a1 and a2 of those shingles and have b1 and b2 extra ones, their similarity is at least
    (|C| - a1 - a2) / (|C| + b1 + b2). This meets the threshold t if a + t * b is at most
    (1 - t) * |C| / 2 for both sets.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _Postings(sample["text"], n_words).shingles, return_counts=True
        )
        centroid = shingles[2 * counts > len(sample)].tobytes()
        return pa.table({"home": sample["home"][:1], "centre": [centroid]})

    def is_near_centroid(text: str, centroid: pa.Scalar) -> bool:
        shingles = shingle_hashes(text, n_words)
        centroid_shingles = np.frombuffer(centroid.as_py(), np.uint64)
        n_shared = len(np.intersect1d(shingles, centroid_shingles, assume_unique=True))
        distance = (
            len(centroid_shingles) - n_shared + threshold * (len(shingles) - n_shared)
        )
        return distance + 1e-6 < (1 - threshold) * len(centroid_shingles) / 2

    def filter_near_centroid(batches: Batches) -> Batches:
        for batch in batches:
            texts = chain.from_iterable(text_slices(batch["text"]))
            yield batch.select(_MEMBER_SCHEMA.names).filter(
                list(map(is_near_centroid, texts, batch["centre"]))
            )

    prepare_tasks()
    bucket_sizes = candidates.groupBy("home").agg(F.sum("space").alias("space"))
    large_bucket_rows = lookup(
        candidates, save_step(bucket_sizes.filter("space > 1")), ["home"], "left_semi"
    )
    grouped_samples = (
        sample_per_group(large_bucket_rows, ["home"])
        .select("home", "text")
        .groupBy("home")
    )
    centroids = save_step(
        grouped_samples.applyInArrow(compute_centroid, "home BIGINT, centre BINARY")
    )
    with_centroids = lookup(large_bucket_rows, centroids, ["home"]).withColumn(
        "clique", xxhash64("home")
    )
    return map_batches(
        with_centroids.select(*_MEMBER_SCHEMA.names, "text", "centre"),
        filter_near_centroid,
        _MEMBER_SCHEMA,
    )


def _assign_buckets(
    node_members: DataFrame, candidates: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Return each item's `clique`, bucket (`house`) and all buckets in its nodes (`houses`)."""
    with_bucket_ids = candidates.join(
        cliques.select("key", "clique"), "key", "left"
    ).selectExpr("key", "clique", "space", "coalesce(clique, home) AS number")
    bucket = expr("struct(number, ceil(sum(space)) AS n_rooms) AS house")
    assignments = lookup(
        with_bucket_ids,
        save_step(with_bucket_ids.groupBy("number").agg(bucket)),
        ["number"],
    )
    bucketed_members = save_step(
        node_members.select("key", "node").join(
            assignments.drop("number", "space"), "key"
        )
    )
    buckets_per_node = bucketed_members.groupBy("node").agg(
        collect_set("house").alias("houses")
    )
    return (
        lookup(bucketed_members, buckets_per_node, ["node"])
        .groupBy("key", "clique", "house")
        .agg(array_distinct(flatten(collect_set("houses"))).alias("houses"))
    )


def _similar(
    threshold: float, n_words: int, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity meets `threshold`.

    Intersection sizes are computed by multiplying the incidence matrices of the two blocks.
    """
    left_postings = _Postings(left["text"], n_words)
    right_postings = (
        left_postings if left is right else _Postings(right["text"], n_words)
    )
    all_shingles = left_postings.shingles
    if left is not right:
        all_shingles = np.sort(
            np.concatenate(
                [
                    _deduplicate_sorted(left_postings.shingles),
                    _deduplicate_sorted(right_postings.shingles),
                ]
            )
        )
    shared_shingles = _deduplicate_sorted(
        all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
    )
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        columns = shared_shingles[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            left_postings.incidence(columns) @ right_postings.incidence(columns).T
        )
    return (
        overlaps / (left_postings.sizes[:, None] + right_postings.sizes - overlaps)
        >= threshold
    )


class _Postings:
    """Inverted index of sorted shingle hashes, each paired with the index of its source text."""

    def __init__(self, texts: pa.ChunkedArray, n_words: int):
        shingle_sets = [
            shingle_hashes(text, n_words)
            for chunk in text_slices(texts)
            for text in chunk
        ]
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        unsorted = np.concatenate(shingle_sets)
        order = unsorted.argsort()
        self.shingles = unsorted[order]
        self._owners = np.arange(len(shingle_sets), dtype=np.int32).repeat(self.sizes)[
            order
        ]

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the binary text-by-shingle incidence matrix. `columns` must be sorted."""
        start = self.shingles.searchsorted(columns[0])
        end = self.shingles.searchsorted(columns[-1], "right")
        column_indices = columns.searchsorted(self.shingles[start:end])
        is_match = columns[column_indices] == self.shingles[start:end]
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self._owners[start:end][is_match], column_indices[is_match]] = 1
        return matrix


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
