"""End-to-end pipeline tests on a synthetic corpus built to exercise each stage's filtering."""

import random

import pytest

import corpus_pipeline
from tests.llm.rows import random_text, table
from twinframe.storage import save_step

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = (
    "row key toxicity n_removed kept n_links topic n_tokens sampled probability"
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)

    def generate_lines(n):
        return "\n".join(random_text(rng, 25) for _ in range(n))

    corpus = {
        n: generate_lines(4) + " dunderhead" * 3 * (n % 5 == 0) for n in range(300)
    }
    corpus |= {
        300: corpus[1],
        301: f"{generate_lines(1)}\n{corpus[2]}",
        302: random_text(rng, 20_000),
    }
    return corpus | {
        303: f"{corpus[302]} more",
        304: None,
        305: "",
        None: generate_lines(1),
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            text,
            [None, "en"][n % 2],
            [None, "a", "a", "a"][n % 7 % 4],
            len(text or ""),
        )
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    table(spark, rows + rows[3:4], DOCUMENT_SCHEMA, CONFLICTING_COLUMNS).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, texts, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = save_step(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
    non_toxic_ids, line_dedup_ids, near_dedup_ids, sampled_ids, encoded_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert set(non_toxic_ids) == texts.keys() - set(range(0, 300, 5))
    assert (
        set(line_dedup_ids) == set(non_toxic_ids) - {300}
        and line_dedup_ids.count(3) == 2
    )
    expected_texts = texts | {301: texts[301].partition("\n")[0]}
    assert all(row.text == expected_texts[row.doc_id] for row in stage_outputs[1])
    assert all(row.n_chars == len(row.text or "") for row in stage_outputs[1])
    assert (
        set(near_dedup_ids) == set(line_dedup_ids) - {303, 305}
        and near_dedup_ids.count(3) == 1
    )
    assert (
        set(sampled_ids) < set(near_dedup_ids)
        and 0.3 < len(sampled_ids) / len(near_dedup_ids) < 0.7
    )
    assert all(
        row[name] == "extra"
        for row in stage_outputs[3]
        for name in CONFLICTING_COLUMNS.split()
    )
    assert set(encoded_ids) == set(sampled_ids) and all(
        row.round_trips for row in stage_outputs[4]
    )

    pipeline_output = corpus_pipeline.run(spark, folder).collect()
    assert sorted(pipeline_output, key=repr) == sorted(stage_outputs[4], key=repr)


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
