"""Corpus loading helpers and settings shared by the reports and the pipeline.

A corpus directory contains Parquet tables named `<table>.parquet`: `documents` (doc_id, text, lang,
source, n_chars), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding, label) and `pages`
(page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from twinframe.llm.mixing import TemperedShares
from twinframe.llm.toxicity import ToxicityModel, fit_toxicity
from twinframe.llm.vocabulary import Vocabulary
from twinframe.storage.files import escape_glob

TOXICITY_THRESHOLD = 0.5

# Rebalancing is strongest for sources and weakest for topics.
MIX_TARGETS = {
    "topic": TemperedShares(0.9),
    "lang": TemperedShares(0.7),
    "source": TemperedShares(0.5),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def load_default_vocabulary() -> Vocabulary:
    """Load the 50k byte-level BPE vocabulary from `TOKENIZER_DIR`."""
    return Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus(spark, data_dir), labels)


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
