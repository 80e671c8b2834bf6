"""Tests for the quality classifier and its conditional random field (CRF)."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from closebook.llm import queries
from closebook.llm.corpus import read_table
from closebook.llm.crf import LinearChainCRF
from closebook.llm.quality import (
    drop_low_quality,
    score_documents,
    score_lines,
    train_quality_model,
)
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import edge_case_rows, documents, random_text

# Synthetic examples of high-quality prose and low-quality noise.
GOOD_LINE = "The kalo of mine is at the suta, and a ripo was with it. This dewu to lomi in nesu."
BAD_LINE = " ".join(f"{word}$$$" for word in random_text(1, 12).split())


@pytest.fixture(scope="module")
def model(spark, corpus) -> LinearChainCRF:
    return queries.quality_model(spark, corpus)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 2))
    bounds = np.array([0, 0, 1, 8, 8, 13])
    expected = []
    for sequence in np.split(features, bounds[1:-1]):
        scores = np.pad(sequence @ crf.weights, ((1, 1), (0, 0)))
        emission_scores = scores[:-2, 0] + scores[1:-1, 1] + scores[2:, 2]
        labellings = np.array(list(product((0, 1), repeat=len(sequence))), int)
        transition_scores = crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(
            axis=1
        )
        weights = np.exp(labellings @ emission_scores + transition_scores)
        expected.extend(weights @ labellings / weights.sum())
    assert crf.marginals(features, bounds) == pytest.approx(expected)


def test_fit_learns_from_neighbouring_features():
    features = np.random.default_rng(0).choice([-1.0, 1.0], size=(600, 1))
    labels = (np.roll(features[:, 0], -1) > 0).astype(int)
    bounds = np.arange(0, 601, 100)
    crf = LinearChainCRF.fit(features, labels, bounds)
    assert np.mean((crf.marginals(features, bounds) > 0.5) == labels) > 0.98


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    labels = read_table(spark, corpus, "labels")
    flipped_quality = expr(
        "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - quality, quality)"
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    scores = queries.quality_scores(spark, str(tmp_path))
    assert_rows(scores, queries.quality_scores(spark, corpus))
    recalls = scores.filter("held_out").join(labels, "doc_id").groupBy("quality")
    recalls = dict(recalls.agg(expr("avg(int(predicted = quality))")).collect())
    assert recalls[0] > 0.95 and recalls[1] > 0.95


def test_detects_low_quality_lines_and_weights_score_by_length(spark, model):
    templates = [GOOD_LINE] * 3 + [BAD_LINE] * 4 + [GOOD_LINE] * 3
    lines = [
        f"{random_text(seed, 1)} {template}" for seed, template in enumerate(templates)
    ]
    docs = documents(spark, [(1, "\n\n".join(lines))])
    line_scores = [line.good for line in score_lines(docs, model).first().lines]
    assert [score > 0.5 for score in line_scores] == [
        template == GOOD_LINE for template in templates
    ]
    weighted_mean = np.average(
        line_scores, weights=[len(line.replace(" ", "")) for line in lines]
    )
    assert score_documents(docs, model).first().score == pytest.approx(weighted_mean)


def test_filter_keeps_edge_case_rows_meeting_score_threshold(strained, model):
    rows = [*edge_case_rows(), (3000, f"{GOOD_LINE}\n" * 9 + f"{BAD_LINE}\n" * 20_000)]
    docs = documents(strained, rows)
    scores = [score for _, score in collect_rows(score_documents(docs, model))]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.1
    assert scores[:4] == [0, 0, 0, 0]
    filtered = drop_low_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    expected = [row for row, score in zip(rows, scores, strict=True) if score >= 0.3]
    assert_rows(filtered.select("doc_id", "text"), expected)


def test_training_on_unusable_labels_yields_neutral_scores(spark):
    docs = documents(
        spark, [(1, GOOD_LINE), (2, BAD_LINE), (None, BAD_LINE), (3, None)]
    )
    rows = [(1, 0), (1, 1), (2, None), (2, 7), (None, 0), (3, 1), (4, 1)]
    model = train_quality_model(
        docs, spark.createDataFrame(rows, "doc_id LONG, quality INT")
    )
    assert_rows(
        score_documents(docs, model), [(1, 0.5), (2, 0.5), (None, 0.5), (3, 0.0)]
    )
