"""Skew-tolerant reductions, joins and running aggregates by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from twinframe.storage import checkpoint


def drop_copies(records: DataFrame) -> DataFrame:
    """Deduplicate by `record_id`. Partial aggregation combines duplicates before the shuffle."""
    return records.dropDuplicates(["record_id"])


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest `order` for each key. Each task shuffles one row per key.

    Spark also applies the row number limit before the shuffle and prunes columns that are unused
    downstream. This matters most when a key's rows are spread across files, so that nearly all of
    them are shuffled.
    """
    rank_col = "_place_from_newest"
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    latest = rows.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} = 1"
    )
    return latest.drop(rank_col).selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    Spark broadcasts the table if its measured size is small, and otherwise splits skewed join
    partitions. It skips the split when the join shares its partitioning with an upstream or
    downstream aggregation, which is the usual case here. Adding a key hash to the join keys gives
    the join its own partitioning, so a hot key is always split.
    """
    hash_col = f"_hash_of_{keys[0]}"
    key_hash = f"xxhash64(string({keys[0]})) AS {hash_col}"
    left = rows.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    return left.join(right, [*keys, hash_col], how).drop(hash_col)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, n_words: int = 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose `key` may be in `keys_df` and the rest.

    Only the first result needs to be joined. The Bloom filter is broadcast as at most `n_words`
    64-bit rows. With more keys than bits it filters out little, but never has false negatives.
    """
    word_col = f"_word_of_{key}"
    bits_col = f"_bits_of_{key}"
    word_index = pmod(xxhash64(key), lit(n_words)).alias(word_col)
    bit_mask = expr(f"shiftleft(1L, hash({key}))")
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias(bits_col))
    joined = rows.select("*", word_index).join(broadcast(bitmap), word_col, "left")
    may_match = bit_mask.bitwiseAND(zeroifnull(bits_col)) != 0
    return joined.filter(may_match).drop(word_col, bits_col), joined.filter(
        ~may_match
    ).drop(word_col, bits_col)


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all `rows` whose `key` is in `keys_df`, plus any Bloom filter false positives."""
    return split_by_bloom_filter(rows, keys_df, key)[0]


def set_digest(column: str) -> Column:
    """Aggregate distinct values into a 128-bit digest to compare sets without collecting them."""
    hashes = (F.hex(bit_xor(xxhash64(lit(salt), column))) for salt in (0, 1))
    return concat_ws(" ", *hashes)


def assign_range_blocks(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly and add a `block` ID for `with_running_aggregate`."""
    partitioned = rows.repartitionByRange(key, *order)
    return checkpoint(partitioned.withColumn("block", spark_partition_id()))


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    *,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the sum or maximum of `value_col` over preceding rows with the same key.

    No task has to process a whole key. `rows` must have a `block` column that increases with
    `order`. Blocks are aggregated first, then each is seeded with one row holding the aggregate
    of the key's preceding blocks.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_totals = rows.groupBy(key, "block").agg(agg_func(value_col).alias(value_col))
    prior_total = agg_func(value_col).over(preceding.partitionBy(key).orderBy("block"))
    seed_rows = block_totals.select(
        key, "block", prior_total.alias(value_col), lit(True).alias("_opens")
    )
    block_window = preceding.partitionBy(key, "block").orderBy(desc("_opens"), *order)
    return (
        rows.unionByName(seed_rows.dropna(subset=[value_col]), allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(block_window))
        .filter("_opens IS NULL")
        .drop("_opens", "block")
    )
