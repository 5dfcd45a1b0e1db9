"""End-to-end tests of the corpus jobs against reference SQL, pure Python implementations or held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from raceline.catalog import load_job_sql
from raceline.llm import jobs
from tests.llm.test_language_model import tokens
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(medium_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }


def hash_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "job",
    [jobs.near_duplicate_groups, jobs.nearest_embeddings, jobs.benchmark_contamination],
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = connection.sql(load_job_sql(job.__name__))
    result_df = job(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_quality_scores_predict_held_out_labels(spark, medium_dir, texts):
    scores_by_id = {
        row.doc_id: row
        for row in jobs.document_quality_scores(spark, medium_dir).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in scores_by_id.items()} == {
        i: hash_fold(i, 4) == 2 for i in texts
    }
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    correct = [
        scores_by_id[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if scores_by_id[row["doc_id"]].held_out
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_pii_digests_match_reference_patterns(spark, medium_dir, texts):
    result = jobs.personal_data_spans(spark, medium_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        ]
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_unigram_scores_match_reference_and_held_out_text_compresses(
    spark, medium_dir, texts
):
    counts = Counter(
        token
        for i, text in texts.items()
        if hash_fold(i, 7) != 2
        for token in tokens(text)
    )
    total = counts.total()
    result = jobs.language_model_scores(spark, medium_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                hash_fold(doc_id, 7) == 2,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                unigram_score,
            )
        )
    assert_same_rows([row[:6] for row in result], expected)
    held_out_bits = sorted(row.bits_per_byte for row in result if row.held_out)
    assert held_out_bits[len(held_out_bits) // 2] < 3


def test_tokenization_round_trips_every_document(spark, medium_dir, texts):
    assert jobs.sentence_piece_ids(spark, medium_dir).where(
        "round_trip"
    ).count() == len(texts)


def test_detects_declared_licences(spark, medium_dir, texts):
    mit_doc_ids = {
        row.doc_id
        for row in jobs.document_licences(spark, medium_dir).collect()
        if "MIT" in row.licences
    }
    assert (
        mit_doc_ids
        == {doc_id for doc_id, text in texts.items() if "under the MIT License" in text}
        != set()
    )


def test_each_assistant_reply_is_a_loss_span_exactly_once(spark, medium_dir):
    turns = pq.read_table(f"{medium_dir}/conversations.parquet").to_pylist()
    examples = jobs.chat_training_examples(spark, medium_dir).collect()
    loss_spans = [
        (row.conv_id, row.text[row.loss_start : row.loss_end]) for row in examples
    ]
    assert_same_rows(
        loss_spans,
        [
            (turn["conv_id"], turn["text"])
            for turn in turns
            if turn["role"] == "assistant"
        ],
    )
