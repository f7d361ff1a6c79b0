"""Predefined report jobs over a corpus directory, one per operator.

Reports replace large values with digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    regexp_extract,
    sha2,
    size,
    transform,
)

from twinframe.llm.bpe import compile_lexicon, encode_texts
from twinframe.llm.corpus import (
    MIX_TARGETS,
    TOXICITY_THRESHOLD,
    load_default_vocabulary,
    is_held_out,
    read_corpus,
    train_toxicity_model,
)
from twinframe.llm.embedding_dedup import link_similar_vectors
from twinframe.llm.jaccard import link_similar_texts
from twinframe.llm.licenses import scan_licenses
from twinframe.llm.line_dedup import remove_repeated_lines
from twinframe.llm.mixing import mix_to_targets
from twinframe.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    harvest_examples,
    learn_formats,
    scan_secrets,
)
from twinframe.llm.top_k import quantize, top_k_search
from twinframe.llm.topics import tag_topics
from twinframe.llm.toxicity import score_toxicity
from twinframe.llm.warc import assemble_captures, read_warc, write_warc
from twinframe.operators.keyed import lookup
from twinframe.storage import new_folder, save_step


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and outcome for a balanced 50% token sample."""
    mixed = mix_to_targets(tag_topics(read_corpus(spark, data_dir)), MIX_TARGETS)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts, rule match digest and all spans as kind:start:end."""
    docs = read_corpus(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return scan_secrets(docs, learn_formats(harvest_examples(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(LEARNED_KIND)).cast("bigint").alias(f"n_{LEARNED_KIND}"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count (same label, cosine >= 0.98), component and `kept` flag."""
    linked = link_similar_vectors(read_corpus(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity, prediction and whether it was held out from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        scored.toxicity.alias("score"),
        (scored.toxicity >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxic_terms").alias("n_terms"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector, after quantizing to steps of 1/64."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    quantized = vectors.withColumn("embedding", quantize(vectors.embedding, 64))
    return top_k_search(quantized.filter("vec_id % 20 = 0"), quantized, k=20)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def warc_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then report each page's capture using only those files.

    A revisit record reports the payload size and digest of the response that it `refers_to`.
    """
    archive_dir = output_dir or new_folder(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    page_id = regexp_extract(get("metadata", 0).fields, r"page-id: (-?\d+)", 1)
    captures = save_step(
        assemble_captures(read_warc(spark, archive_dir, payloads=False)).select(
            page_id.try_cast("bigint").alias("page_id"),
            coalesce("response.refers_to", "capture_id").alias("holder"),
            "response.record_type",
            "response.payload_bytes",
            "response.payload_digest",
        )
    )
    responses = captures.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS holder_page", "payload_bytes", "payload_digest"
    )
    return lookup(
        captures.select("page_id", "record_type", "holder"), responses, ["holder"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        expr("if(record_type = 'revisit', holder_page, NULL) AS refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    vocabulary = load_default_vocabulary()
    lexicon = compile_lexicon(docs, vocabulary)
    return encode_texts(docs, vocabulary, lexicon, and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase positions and licenses matched by phrase or notice."""
    return scan_licenses(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.start)) AS first_word",
        "bigint(array_max(phrases.start)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "license_score AS score",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, link count and `kept` flag."""
    linked = link_similar_texts(read_corpus(spark, data_dir))
    return linked.select("doc_id", "class_id", "n_links", "kept")
