from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.attention import GatedAttention
from tabforge.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words_of
from tests.support import save_and_load_model

LEARNER = QualityClassifier("good", passage_words=20, steps=400)


def make_document_text(n):
    """Generate ten synthetic passages, deliberately corrupting one when ``n`` is odd."""
    passages = [prose((n, i), 20) for i in range(10)]
    if n % 2:
        passages[n // 2 % 10] = passages[n // 2 % 10].replace(" ", "### ")
    return " ".join(passages)


def make_labelled_documents(spark, ids, partitions=3):
    rows = [(n, make_document_text(n)) for n in ids] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    return documents(spark, rows, partitions).withColumn(
        "good", 1 - F.col("doc_id") % 2
    )


@pytest.fixture(scope="module")
def model(spark):
    return LEARNER.fit(make_labelled_documents(spark, range(120)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5, 4, 3)
    x = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    y = np.array([1, 0, 0.5])
    initial = network.initial_parameters(rng).astype(float)

    def loss(parameters):
        p = network.forward(parameters, x, offsets).probability.ravel()
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    expected = [
        (loss(initial + h) - loss(initial - h)) / 2e-6
        for h in 1e-6 * np.eye(len(initial))
    ]
    np.testing.assert_allclose(
        network.gradient(initial, x, offsets, y), expected, atol=1e-7
    )


def reference_features(text):
    """Compute one feature vector per passage by iterating over its words."""
    words = [word.encode() for word in words_of(text)]
    rows = []
    n_passages = -(-len(words) // LEARNER.passage_words)
    for passage in range(n_passages):
        indices = [
            i for i in range(len(words)) if i * n_passages // len(words) == passage
        ]
        data, lengths = b"".join(words[i] for i in indices), [
            len(words[i]) for i in indices
        ]
        row = [(data.count(byte) / len(data)) ** 0.5 for byte in range(256)]
        row += [
            np.mean(np.minimum(lengths, 16) == length) ** 0.5 for length in range(1, 17)
        ]
        for n in (1, 2, 5):
            ngrams = [words[i : i + n] for i in range(len(words) - n + 1)]
            for start in (indices[0], 0):
                row.append(
                    np.mean([words[i : i + n] in ngrams[start:i] for i in indices])
                )
        rows.append([*row, np.log(len(indices) / LEARNER.passage_words)])
    return rows


def reference_score(parameters, passages):
    """Compute the document score and gated attention weights, one passage at a time."""
    weights = iter(parameters.tolist())

    def build_layer(n_inputs, n_outputs):
        *rows, biases = [
            [next(weights) for _ in range(n_outputs)] for _ in range(n_inputs + 1)
        ]
        return lambda values: np.dot(values, rows) + biases

    encode = build_layer(len(passages[0]), 32)
    signal = build_layer(32, 16)
    gate = build_layer(32, 16)
    attention = build_layer(16, 1)
    output = build_layer(32, 1)
    encoded = [np.maximum(encode(passage), 0) for passage in passages]
    exp_logits = [
        np.exp(attention(np.tanh(signal(h)) / (1 + np.exp(-gate(h)))))[0]
        for h in encoded
    ]
    pooled = sum(weight * h for weight, h in zip(exp_logits, encoded)) / sum(exp_logits)
    return 1 / (1 + np.exp(-output(pooled)[0])), np.divide(exp_logits, sum(exp_logits))


def test_scores_and_attention_match_reference(spark, model):
    texts = [
        make_document_text(300),
        make_document_text(301),
        "a b c d e f " * 9,
        *EDGE_CASE_TEXTS[3:],
    ]
    for row in model.transform(documents(spark, list(enumerate(texts)))).collect():
        score, attention = reference_score(
            model.parameters, reference_features(row.text)
        )
        np.testing.assert_allclose(
            [row.score, *row.attention], [score, *attention], atol=1e-5
        )


def test_fit_by_id_with_separate_label_table_matches_fit(spark, model):
    docs = make_labelled_documents(spark, range(120))
    model_by_id = LEARNER.fit_by_id(docs.drop("good"), docs.select("doc_id", "good"))
    assert (model_by_id.parameters == model.parameters).all()


def test_predicts_mean_label_for_text_with_conflicting_labels(spark):
    docs = documents(spark, [(n, make_document_text(0)) for n in range(4)])
    docs = docs.withColumn("good", F.sign("doc_id"))
    assert LEARNER.fit(docs).transform(docs).first().score == pytest.approx(
        0.75, abs=0.01
    )


def test_attention_identifies_corrupted_passage_in_held_out_documents(
    spark, model, tmp_path
):
    holdout_df = make_labelled_documents(spark, range(200, 260)).dropna(subset="doc_id")
    for row in (
        save_and_load_model(spark, model, tmp_path).transform(holdout_df).collect()
    ):
        assert round(row.score) == row.good
        assert sum(row.attention) == pytest.approx(1)
        assert row.good or np.argmax(row.attention) == row.doc_id // 2 % 10


def test_scores_all_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one", f"{prose(1, 20_000)} {make_document_text(19)}"]
    rows = sorted(model.transform(documents(spark, list(enumerate(texts)))).collect())
    assert [(row.score, row.attention) for row in rows[:3]] == [(0, [])] * 3
    assert all(0 <= row.score <= 1 for row in rows) and rows[3].score == rows[-2].score
    assert np.argmax(rows[-1].attention) + 1 == len(rows[-1].attention) == 1_010


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark, model
):
    bounded = replace(LEARNER, max_documents=50, max_bytes=20_000, steps=20)
    first = bounded.fit(make_labelled_documents(spark, range(120)))
    second = bounded.fit(
        make_labelled_documents(spark, [*range(120), *range(60)], partitions=7)
    )
    assert (first.parameters == second.parameters).all()
    assert (
        not replace(bounded, max_bytes=10)
        .fit(make_labelled_documents(spark, range(9)))
        .parameters.any()
    )


def test_model_fitted_without_labels_scores_nonblank_text_one_half(spark):
    empty_df = make_labelled_documents(spark, []).limit(0)
    untrained_model = LEARNER.fit(empty_df)
    assert untrained_model.transform(empty_df).collect() == []
    assert (
        untrained_model.transform(documents(spark, [(1, "some text")])).first().score
        == 0.5
    )
