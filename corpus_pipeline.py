"""Turns a raw corpus into token ids for training: filter, deduplicate, balance and encode.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, struct

from twinframe import llm
from twinframe.llm import corpus
from twinframe.storage import save_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty texts."""
    scored_df = llm.score_toxicity(
        _select_with_row_struct(docs, "text"),
        corpus.train_toxicity_model(spark, sf_dir),
    )
    return scored_df.filter(scored_df.toxicity < corpus.TOXICITY_THRESHOLD).select(
        "row.*"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and drop documents that are left with only whitespace.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    cleaned_df = llm.remove_repeated_lines(
        _select_with_row_struct(docs, "doc_id", "text")
    )
    row_struct = cleaned_df.row.withField("text", cleaned_df.text)
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField(
            "n_chars", expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    filtered_df = cleaned_df.filter(
        (cleaned_df.n_removed == 0) | cleaned_df.text.rlike(r"\S")
    )
    return filtered_df.select(row_struct.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each cluster of similar texts.

    Null and empty texts form one cluster. Identical rows are deduplicated unless their id is null.
    """
    linked_df = llm.link_similar_texts(_select_with_row_struct(docs, "doc_id", "text"))
    canonical_df = (
        linked_df.filter("kept AND n_links > 0")
        .select("row.*")
        .dropDuplicates(["doc_id"])
    )
    return linked_df.filter("n_links = 0").select("row.*").union(canonical_df)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic. Null is its own category."""
    tagged_df = llm.tag_topics(
        _select_with_row_struct(docs, "doc_id", "text", "source", "lang")
    )
    return (
        llm.mix_to_targets(tagged_df, corpus.MIX_TARGETS)
        .filter("sampled")
        .select("row.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and add a round-trip check. Null is treated as empty."""
    vocabulary = corpus.load_default_vocabulary()
    lexicon = llm.compile_lexicon(docs, vocabulary)
    encoded_df = llm.encode_texts(docs, vocabulary, lexicon, and_decode=True)
    check_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": expr("decoded = coalesce(text, '')"),
    }
    return encoded_df.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", balance_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing the output of each stage."""
    docs = corpus.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `row` struct, so operators cannot overwrite its fields."""
    return docs.select(*columns, struct("*").alias("row"))
