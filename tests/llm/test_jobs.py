"""End-to-end tests for the jobs and the corpus pipeline. The email address in the test corpus is fictitious."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flowprep.llm import queries, queries_sql
from flowprep.llm.pii import detect_pii
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_low_quality_text,
    prose,
    add_conflicting_columns,
)

JOBS = [
    queries.language_id,
    queries.simhash_groups,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.toxicity_scores,
    queries.personal_data,
    queries.packed_pieces,
    queries.quality_votes,
    queries.token_files,
    queries.embedding_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def truth(plain_tables):
    docs, labels = (
        pd.read_parquet(Path(plain_tables, f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture
def run(spark, plain_tables, truth):
    def run_job(job):
        result = job(spark, plain_tables).toPandas().set_index("doc_id").sort_index()
        assert list(result.index.unique()) == list(truth.index)
        return result

    return run_job


def assign_folds(truth, n_folds):
    return truth.index.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, plain_tables, tmp_path, job):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(plain_tables, name)).empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []


def test_language_id_holdout_accuracy(run, truth):
    actual = run(queries.language_id)
    assert (actual.held_out == (assign_folds(truth, 4) == 2)).all()
    assert (actual.lang_pred == truth.lang)[actual.held_out].mean() > 0.98


def test_quality_holdout_accuracy(run, truth):
    actual = run(queries.quality_scores)
    assert (actual.held_out == (assign_folds(truth, 5) == 0)).all() and (
        actual.predicted == (actual.score >= 0.3)
    ).all()
    assert (actual.predicted == truth.quality)[
        actual.held_out & truth.quality.notna()
    ].mean() > 0.95


def test_toxicity_holdout_false_positive_rate_and_recall(run, truth):
    flag_rates = (
        run(queries.toxicity_scores).query("held_out").toxic.groupby(truth.toxic).mean()
    )
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.5


def test_quality_votes_match_reference_sql_and_labels(run, truth):
    actual = run(queries.quality_votes)
    with duckdb.connect() as connection:
        connection.register("documents", truth.reset_index())
        expected = (
            connection.sql(queries_sql.TEXT_COUNTS_SQL)
            .df()
            .set_index("doc_id")
            .sort_index()
        )
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    keep_rates = actual.kept[~actual.base_failed].groupby(truth.quality).mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_fingerprints_and_checksums_match_reference(run, truth):
    assert list(run(queries.simhash_groups).fingerprint) == [
        f"{brute_force.simhash(text):016x}" for text in truth.text
    ]

    actual = run(queries.bpe_round_trip)
    encoding = brute_force.tiktoken_encoding("byte_bpe_multi_50k.tiktoken")
    assert list(actual.ids_sha256) == [
        sha256(",".join(map(str, encoding.encode_ordinary(text))))
        for text in truth.text
    ]
    assert list(actual.decoded_sha256) == list(map(sha256, truth.text))

    ids = brute_force.encode_texts("byte_bpe_50k.json", truth.text, 2)
    assert list(run(queries.token_files).ids_crc32) == list(
        map(brute_force.checksum, ids)
    )

    actual = run(queries.personal_data)
    spans = list(map(brute_force.certain_spans, truth.text))
    assert list(actual.base_sha256) == [
        sha256(",".join(":".join(map(str, span)) for span in doc_spans))
        for doc_spans in spans
    ]
    assert list(actual.n_email + actual.n_ip + actual.n_card + actual.n_phone) == list(
        map(len, spans)
    )


def test_detect_pii_plan_has_no_python_udf_or_shuffle(spark, plain_tables, capsys):
    detect_pii(spark.read.parquet(f"{plain_tables}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_pipeline_applies_every_stage(spark, tmp_path, output):
    clean_rows = [
        (n, prose(n, 400, language), language)
        for n, language in enumerate(["aa", "bb"] * 20)
    ]
    pii_row = (40, f"{prose(40)} Write to ann@example.org.", None)
    no_word_rows = [(50, None, "aa"), (51, "12 34", None)]
    low_quality_rows = [(60 + n, make_low_quality_text(n), "bb") for n in range(9)]
    duplicate_rows = [
        clean_rows[0],
        (70, clean_rows[1][1] + " Thend.", "bb"),
        (None, *clean_rows[2][1:]),
    ]
    docs = documents(
        spark, [*clean_rows, pii_row, *no_word_rows, *low_quality_rows, *duplicate_rows]
    )
    docs = docs.selectExpr("*", "bigint(len(text)) AS n_chars")
    docs = add_conflicting_columns(
        docs, "kept", "score", "spans", "piece", "component_id"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), output)
        .toPandas()
        .sort_values("doc_id")
    )
    stages = [
        pd.read_parquet(output / name).sort_values("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert list(map(len, stages)) == [53, 44, 41, 41]
    assert all(
        list(stage.columns) == docs.columns and (stage.score == "mine").all()
        for stage in stages
    )
    texts = [*(text for _, text, _ in clean_rows), f"{prose(40)} Write to [EMAIL]."]
    assert list(stages[-1].text) == texts and list(stages[-1].n_chars) == list(
        map(len, texts)
    )
    ids = brute_force.encode_texts(
        queries.PACKING_TOKENIZER, texts, queries.PACKING_END_ID
    )
    assert list(chunks.ids_crc32) == list(map(brute_force.checksum, ids))
