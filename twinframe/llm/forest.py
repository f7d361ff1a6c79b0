"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as one sorted table of paths.

An item's *path* in a tree is the tree index followed by one MinHash label per level. Sorted paths
act as prefix tries, since the items under a node are contiguous. Two sets with Jaccard similarity s
share a prefix of d labels with probability s^d, so shorter prefixes increase both recall and cost.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, substring, when
from pyspark.sql.pandas.types import to_arrow_schema

from twinframe.llm.tasks import Batches, map_batches
from twinframe.operators.keyed import lookup
from twinframe.storage import save_step

_LABEL_DTYPE = np.dtype(">u2")
_MAX_DEPTH = 16

# Number of shingles hashed per batch, sized to keep the hashes in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LSHForest:
    """A forest of `n_trees` tries, with prefix lengths tuned to find pairs at `threshold`.

    All prefixes are shortened until such a pair is found with probability `recall`. A prefix is
    then shortened further towards `sparse_recall` while its node has at most `sparse_size` items.
    Long prefixes keep boilerplate in separate nodes, while short ones match pairs in sparse regions.
    """

    threshold: float = 0.8
    n_trees: int = 32
    recall: float = 0.9999
    sparse_recall: float = 0.9999999
    sparse_size: int = 16
    seed: int = 0

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares `depth` labels in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    def depths(self) -> range:
        """Return the prefix lengths in use, from longest to shortest."""
        depths = range(1, _MAX_DEPTH + 1)
        max_depth = sum(self.recall_at(depth) >= self.recall for depth in depths)
        if not (0 < self.threshold <= 1 and max_depth):
            raise ValueError(
                "The recall needs more trees, or a threshold above 0 and at most 1"
            )
        min_depth = sum(
            self.recall_at(depth) >= self.sparse_recall for depth in depths[:max_depth]
        )
        return range(max_depth, max(min_depth, 1) - 1, -1)

    def multipliers(self) -> np.ndarray:
        """Generate one random odd multiplier per label, each defining a hash permutation."""
        shape = (self.n_trees * self.depths()[0], 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of 64-bit hashes: the low bits of each permutation's minimum."""
    hashes = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(_LABEL_DTYPE).tobytes()


def find_shared_nodes(forest: LSHForest, items: DataFrame) -> DataFrame:
    """Return one row per item and `node` it shares with other items, with the node's `leader`.

    `items` must have `key`, `size` and `signature` columns. The leader is the node's smallest item.
    """
    paths = _build_trie_paths(forest, items)
    # Range-partition by both path and key to avoid skew when many items share a path.
    sorted_paths = paths.repartitionByRange("path", "key").sortWithinPartitions("path")
    schema = to_arrow_schema(paths.schema)
    candidate_paths = save_step(
        map_batches(sorted_paths, partial(_drop_singleton_paths, forest), schema)
    )
    leaves = candidate_paths.groupBy("path").agg(
        count("*").alias("n_items"), F.min(struct("size", "key")).alias("leader")
    )
    shared_nodes = (
        _shorten_prefixes(forest, leaves).where("n_items > 1").drop("n_items")
    )
    return lookup(candidate_paths, shared_nodes, ["path"]).drop("path")


def _build_trie_paths(forest: LSHForest, items: DataFrame) -> DataFrame:
    bytes_per_tree = forest.depths()[0] * _LABEL_DTYPE.itemsize
    root_sql = f"unhex(lpad(hex(tree), {2 * _LABEL_DTYPE.itemsize}, '0'))"
    exploded = items.selectExpr(
        "*", f"explode(sequence(0, {forest.n_trees - 1})) AS tree"
    )
    return exploded.selectExpr(
        f"{root_sql} || substring(signature, tree * {bytes_per_tree} + 1, {bytes_per_tree}) AS path",
        "key",
        "size",
    )


def _drop_singleton_paths(forest: LSHForest, batches: Batches) -> Batches:
    """Drop sorted paths that do not share their shortest prefix with an adjacent row.

    The first and last rows of a batch are always kept, as they may match a row in another batch.
    """
    depths = forest.depths()
    for batch in batches:
        paths = batch["path"].cast(pa.binary((1 + depths[0]) * _LABEL_DTYPE.itemsize))
        labels = np.frombuffer(
            paths.buffers()[1], _LABEL_DTYPE, len(paths) * (1 + depths[0])
        )
        prefixes = labels.reshape(len(paths), -1)[:, : 1 + depths[-1]]
        same_prefix = np.r_[True, (prefixes[1:] == prefixes[:-1]).all(axis=1), True]
        yield batch.filter(same_prefix[:-1] | same_prefix[1:])


def _shorten_prefixes(forest: LSHForest, leaves: DataFrame) -> DataFrame:
    """Roll each leaf up one level at a time while its node has at most `sparse_size` items."""
    max_depth, *ancestor_depths = forest.depths()
    selected_node = struct(_prefix(max_depth).alias("node"), "n_items", "leader")
    for depth in ancestor_depths:
        subtree_window = Window.partitionBy(
            _prefix(ancestor_depths[-1]), _prefix(depth)
        )
        n_items = F.sum("n_items").over(subtree_window)
        parent = struct(
            _prefix(depth).alias("node"),
            n_items.alias("n_items"),
            F.min("leader").over(subtree_window).alias("leader"),
        )
        selected_node = when(n_items <= forest.sparse_size, parent).otherwise(
            selected_node
        )
    return leaves.select("path", selected_node.alias("reached")).select(
        "path", "reached.*"
    )


def _prefix(depth: int) -> Column:
    return substring("path", 1, (1 + depth) * _LABEL_DTYPE.itemsize)
