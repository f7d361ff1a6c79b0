"""Track which records a job has processed, including late and out-of-order arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or

from twinframe.operators.keyed import lookup
from twinframe.storage import MergedTable, save_step
from twinframe.storage.files import escape_glob

# Each id maps to one bit in a 64-bit word.
_WORD = "shiftright(record_id, 6) AS word"
_BIT = "shiftleft(1L, int(record_id & 63))"

# 2^26 consecutive ids share a block. Block numbers wrap to cap the partition count for sparse ids.
_BLOCK = "int(pmod(shiftright(word, 20), 1024)) AS block"


class Ledger(MergedTable):
    """A persistent set of record ids, stored as bitmaps and partitioned by id block."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path, _merge_bitmaps)

    def add(self, records: DataFrame, commit_no: int) -> None:
        """Mark the ids of `records` as processed."""
        self.upsert(_to_bitmaps(records), commit_no, partition_by=["block"])

    def unseen(self, records: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the records missing from the ledger, optionally as of commit `as_of`.

        The comparison reads only ids. Full records are then joined to just the bitmaps of new ids.
        """
        if not self.folders(as_of):
            return records
        incoming = _merge_bitmaps(_to_bitmaps(records))
        processed = self.blocks_of(records, as_of).selectExpr("word", "bits AS known")
        new_bitmaps = incoming.join(processed, "word", "left").selectExpr(
            "word", "bits & ~coalesce(known, 0) AS bits"
        )
        new_bitmaps = save_step(new_bitmaps.filter("bits <> 0"))
        joined = lookup(records.selectExpr("*", _WORD), new_bitmaps, ["word"])
        return joined.filter(f"bits & {_BIT} <> 0").select(*records.columns)

    def blocks_of(self, records: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read the stored bitmaps from only the block partitions that `records` map to."""
        blocks = _to_bitmaps(records).select("block").distinct().collect()
        pattern = f"block={{{','.join(str(row.block) for row in blocks)}}}"
        matches = (self._files.glob(folder, pattern) for folder in self.folders(as_of))
        return _merge_bitmaps(self._scan([path for paths in matches for path in paths]))

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema("word BIGINT, bits BIGINT")
        bitmaps = reader.parquet(*map(escape_glob, folders), recursiveFileLookup=True)
        return bitmaps.selectExpr("*", _BLOCK)


def _to_bitmaps(records: DataFrame) -> DataFrame:
    return records.selectExpr(_WORD, f"{_BIT} AS bits").selectExpr("*", _BLOCK)


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("word", "block").agg(bit_or("bits").alias("bits"))
