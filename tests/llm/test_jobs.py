"""Validate the report jobs on a realistic corpus against SQL, plain Python and held-out labels."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import when
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import test_line_dedup
from tests.llm.rows import brute_force_components, collect_sorted_tuples
from tests.llm.test_jaccard import shingles
from tests.llm.test_licenses import find_phrase_positions, tokenize
from tests.llm.test_secret_scan import find_rule_spans
from twinframe.llm import jobs, sql
from twinframe.llm.corpus import is_held_out, read_corpus, train_toxicity_model


@pytest.fixture(scope="module")
def texts(data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement, table",
    [
        (jobs.exact_top_k, sql.NEAREST_NEIGHBOURS_SQL, "embeddings"),
        (jobs.warc_captures, sql.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["top_k", "warc"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement, table):
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = conn.sql(statement).to_arrow_table()
    result = job(spark, data_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_source_mix_samples_half_of_tokens_with_temperature_scaling(spark, data_dir):
    input_tokens = Counter()
    expected_tokens = Counter()
    for row in jobs.source_mix(spark, data_dir).collect():
        input_tokens[row.source] += row.n_tokens
        expected_tokens[row.source] += row.n_tokens * row.probability
    scale = (
        input_tokens.total() / 2 / sum(tokens**0.5 for tokens in input_tokens.values())
    )
    assert expected_tokens == pytest.approx(
        {s: scale * n**0.5 for s, n in input_tokens.items()}, rel=0.01
    )


def test_secret_spans(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_rule_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans), serialized_spans, 0)
        )
    assert_same_rows(jobs.secret_scan(spark, data_dir), expected)


def test_toxicity_on_held_out_labels(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = jobs.toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (ground_truth.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    labels_df = read_corpus(spark, data_dir, "labels")
    flipped_label = when(is_held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic)
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, data_dir
    )


def test_line_dedup_matches_brute_force(spark, data_dir, texts):
    result = collect_sorted_tuples(
        jobs.line_dedup(spark, data_dir), "doc_id", "text", "n_lines", "n_removed"
    )
    assert result == test_line_dedup.brute_force_dedup(list(texts.items()), window=3)


def test_token_digests(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(encoding),
            sha256(",".join(map(str, encoding.ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, encoding in zip(texts, encodings)
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, data_dir), expected)


def test_license_phrases(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        matches = find_phrase_positions(tokenize(text))
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(tokenize(text)), len(matches), starts[0], starts[-1], labels)
        )
    results = jobs.license_scan(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in results], expected)
    assert all(
        ("gpl-3" in row.labels) == ("GNU" in texts[row.doc_id]) for row in results
    )


def test_jaccard_join_matches_brute_force(spark, data_dir, texts):
    shingle_sets = [shingles(text) for text in texts.values()]

    def is_linked(i, j):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = min_size >= 0.75 * max_size and len(shingle_sets[i] & shingle_sets[j])
        return overlap / (min_size + max_size - overlap) >= 0.8

    result = collect_sorted_tuples(
        jobs.jaccard_join(spark, data_dir), "doc_id", "n_links", "class_id", "kept"
    )
    assert result == brute_force_components(list(texts), is_linked)


def test_embedding_dedup_reports_every_vector(spark, data_dir):
    ids = pq.read_table(f"{data_dir}/embeddings.parquet")["vec_id"].to_pylist()
    assert_same_rows(
        jobs.embedding_dedup(spark, data_dir), [(n, 0, n, True) for n in ids]
    )
