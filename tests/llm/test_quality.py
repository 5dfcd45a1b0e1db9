import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raceline.llm import quality
from raceline.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from raceline.llm.text_statistics import STATISTIC_NAMES, text_statistics
from raceline.session import create_local_dataframe
from tests.llm.corpus import documents, prose, with_conflicting_columns, words


def junk(seed, count):
    """Generate low-quality text: all caps, a single repeated word, or symbol-heavy."""
    tokens = words(seed, count)
    return ["!! ".join(tokens).upper(), f"{tokens[0]} " * count, "### ".join(tokens)][
        seed % 3
    ]


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, quality int")
    )


def make_corpus(doc_ids):
    return [
        (i, (prose if i % 4 else junk)(i, random.Random(i).randint(20, 300)))
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(i, int(i % 4 > 0)) for i in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "TASK_ROWS", 100)
        return fit_quality_model(
            documents(spark, make_corpus(range(300)) + [(None, "no id")]),
            labels(spark, label_rows),
        )


def test_classifies_held_out_documents(spark, model):
    scored = score_quality(
        documents(spark, make_corpus(range(1000, 1200))), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in scored) >= 198


def test_weights_satisfy_ridge_normal_equations(model):
    design_matrix = model.features(
        text_statistics(pa.array([text for _, text in make_corpus(range(300))]))
    )
    residuals = design_matrix @ model.weights - (np.arange(300) % 4 > 0)
    assert (
        design_matrix.T @ residuals + quality.RIDGE_PENALTY * model.weights
        == pytest.approx(0, abs=1e-7)
    )


def test_calibrated_scores_match_positive_label_rate(spark):
    texts = [junk(0, 50), junk(1, 50), prose(0, 50)]
    rows = [(i, texts[i % 3]) for i in range(300)]
    label_rows = [(i, int(i // 3 < [10, 60, 90][i % 3])) for i in range(300)]
    fitted_model = fit_quality_model(documents(spark, rows), labels(spark, label_rows))
    scored = (
        score_quality(documents(spark, rows[:3]), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([0.1, 0.6, 0.9])
    assert [row.predicted for row in scored] == [0, 0, 1]


def test_scores_edge_case_rows_using_full_text(spark, model):
    good_text = prose("good", 200)
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, f"{good_text} {junk(2, 200_000)}"),
    ]
    docs = documents(spark, rows).withColumn("score", F.lit("own score"))
    scored = score_quality(docs, model).collect()
    score_by_id = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and 0 <= score_by_id[1] == score_by_id[2] <= 1
    assert score_by_id[4] < 0.3 and score_by_id[3] == score_by_id[None] > 0.9
    filtered_df = drop_low_quality(docs.where("text <> ''"), model)
    assert filtered_df.columns == docs.columns
    assert [(row.text, row.score) for row in filtered_df.collect()] == [
        (good_text, "own score")
    ] * 3


def test_drops_nothing_when_labels_or_documents_are_empty(spark):
    docs = documents(spark, make_corpus(range(4)))
    empty_df = documents(spark, [])
    assert (
        drop_low_quality(docs, fit_quality_model(docs, labels(spark, []))).count() == 4
    )
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, labels(spark, [(1, 0)]))
        ).collect()
        == []
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).uniform(-2, 2, (30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, seed=1)(points)[
        :, :-1
    ]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 4))
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array([None, "Go go 1234#\nGo go 1234#", ""]))
    assert not stats[[0, 2]].any()
    stats_by_name = dict(zip(STATISTIC_NAMES, stats[1], strict=True))
    expected = {
        "capitals": 2 / 23,
        "digits": 8 / 23,
        "symbols": 2 / 23,
        "short_words": 4 / 6,
        "commonest_word": 3 / 6,
    }
    expected |= {
        "repeated_words": 4 / 6,
        "repeated_pairs": 2 / 5,
        "doubled_words": 2 / 5,
        "repeated_lines": 1 / 2,
    }
    assert {
        name: stats_by_name[f"share_of_{name}"] for name in expected
    } == pytest.approx(expected)
