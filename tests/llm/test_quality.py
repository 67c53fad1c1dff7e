import zlib

import numpy as np
import pyarrow as pa
import pytest

from countywise.llm import quality
from countywise.llm.attention import AttentionModel, fit_attention
from countywise.operators.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, read_rows, to_tuples

LABEL_SCHEMA = "doc_id long, label int"


def generate_junk_text(seed: int, num_words: int) -> str:
    """Generate synthetic low-quality text: uppercase words with exclamation marks."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1.0, 0, 1])
    weights = fit_attention(instances, bag_sizes, labels, steps=0).weights
    model = AttentionModel(
        {name: rng.normal(size=w.shape) / 2 for name, w in weights.items()}
    )

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - model.forward(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_attention_identifies_key_instance_in_bag():
    rng = np.random.default_rng(2)
    bags = rng.normal(size=(400, 30, 4)) / 2
    labels = np.arange(400) % 2
    bags[labels == 0, 7, 0] = 3
    bag_sizes = np.full(200, 30)
    model = fit_attention(bags[:200].reshape(-1, 4), bag_sizes, labels[:200], steps=300)
    predictions = model.forward(bags[200:].reshape(-1, 4), bag_sizes)
    assert (predictions.scores.round() == labels[200:]).mean() > 0.97
    assert (
        predictions.attention.reshape(200, 30)[::2].argmax(axis=1) == 7
    ).mean() > 0.9


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), "one one", generate_text(1, 300)]
    batched, bag_sizes = quality.passage_features(pa.array(texts))
    unbatched = [
        quality.passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(batched, np.vstack(unbatched)) and np.isfinite(batched).all()
    assert (
        batched.shape == (bag_sizes.sum(), quality.NUM_FEATURES)
        and bag_sizes.min() == 1
    )


def test_held_out_documents_meet_recall_thresholds(spark, corpus_dir):
    scored = {
        row["doc_id"]: row
        for row in quality.document_quality(spark, corpus_dir).collect()
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert not any(
        scored[row.doc_id].held_out
        for row in quality.training_labels(spark, corpus_dir).collect()
    )
    for label, min_recall in [(0, 0.8), (1, 0.95)]:
        ids = [
            row["doc_id"]
            for row in read_rows(corpus_dir, "labels")
            if row["quality"] == label
        ]
        is_correct = [
            scored[id_].predicted == label
            for id_ in ids
            if scored[id_].held_out and texts[id_]
        ]
        assert np.mean(is_correct) >= min_recall


def test_detects_trailing_junk_and_scores_edge_cases(spark):
    rows = [
        (
            n,
            generate_text(n, 20 + n)
            + ("" if n % 2 else " " + generate_junk_text(n, 40)),
        )
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (999, 0),
    ]
    train_df = create_documents_df(spark, [*rows, rows[1], (None, "no id")])
    model = quality.fit_quality_model(
        train_df, create_literal_df(spark, labels, LABEL_SCHEMA), 150, steps=300
    )

    clean_rows = [
        (1, generate_text(1, 30_000)),
        (2, generate_text(2, 90)),
        (2, generate_text(2, 90)),
        (None, generate_text(3, 50)),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (4, f"{generate_text(4, 400)} {generate_junk_text(4, 80)}")],
    )
    assert_same_rows(
        quality.filter_quality_documents(docs_df, model),
        create_documents_df(spark, clean_rows),
    )
    edge_case_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        quality.score_quality("text", model)["score"]
    )
    scores = [score for (score,) in to_tuples(edge_case_df)]
    assert scores[0] == pytest.approx(scores[1]) and all(
        0 <= score <= 1 for score in scores
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.fit_quality_model(
        create_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        quality.filter_quality_documents(create_documents_df(spark, []), model).count()
        == 0
    )
    scored_df = create_documents_df(spark, [(1, "a text")]).select(
        quality.score_quality("text", model)["score"]
    )
    assert to_tuples(scored_df) == [(0.5,)]
