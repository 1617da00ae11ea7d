import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tabforge.llm.quality_rules import QualityRules
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, prose, words_of
from tests.support import get_physical_plan, save_and_load_model

SMALL_VOCABULARY = "ba de fi"
CLEAN_ROWS = [(n, prose(n, 200, SMALL_VOCABULARY)) for n in range(40)]
# Synthetic text, deliberately corrupted for testing.
LOW_QUALITY_ROWS = [
    (100 + n, prose(-n, 200, SMALL_VOCABULARY).upper().replace(" ", "!! "))
    for n in range(1, 9)
]
REPETITIVE_TEXTS = [
    "a b c d e f g a b c d e f x y",
    "z " * 30,
    "l1\nl1\n\n\n \n \nl1\r\nl2\nl1",
    "a b c d",
]
EDGE_CASE_ROWS = [
    (None, text)
    for text in [
        *EDGE_CASE_TEXTS,
        *REPETITIVE_TEXTS,
        prose("long", 20_000, SMALL_VOCABULARY),
    ]
]
ROWS = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS, CLEAN_ROWS[0]]
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeats) > 20 * len(words)
    n_chars = len("".join(words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
        failed,
    )


def extract_ngrams(text):
    words = words_of(text)
    return [*words, *zip([None, *words], words)]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS).withColumn("good", F.col("doc_id") < 20)


@pytest.fixture(scope="module")
def model(docs):
    return QualityRules("good", bucket_bits=17).fit(docs)


@pytest.fixture(scope="module")
def judged(model, docs):
    return model.transform(docs).collect()


def test_base_metrics_match_brute_force(judged):
    actual = sort_rows(
        (row.doc_id, *[row[name] for name in METRIC_COLUMNS]) for row in judged
    )
    assert actual == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in ROWS
    )


def test_scores_match_unhashed_multinomial_log_ratio(judged):
    raw = Counter(ngram for row in judged for ngram in extract_ngrams(row.text))
    target = Counter(
        ngram for row in judged if row.good for ngram in extract_ngrams(row.text)
    )
    scale = target.total() / raw.total()
    for row in judged:
        ratios = [
            math.log((target[g] + 5) / (raw[g] * scale + 5))
            for g in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(ratios) / max(len(ratios), 1), abs=0.02
        )


def test_filter_drops_low_quality_text_and_keeps_untrusted_clean_text(spark):
    docs = documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS).withColumn(
        "trusted", F.col("doc_id") < 20
    )
    filtered_df = docs.filter(QualityRules().fit(docs).keeps())
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(40))


def test_reloaded_model_filter_matches_transform_output(
    spark, docs, model, judged, tmp_path
):
    (loaded,) = save_and_load_model(spark, model, tmp_path).stages
    actual = docs.filter(loaded.keeps()).select("doc_id", "text").collect()
    assert sort_rows(actual) == sort_rows(
        (row.doc_id, row.text) for row in judged if row.kept
    )
    assert {row.score for row in judged} == {"extra"}


def test_min_score_threshold_is_inclusive(docs, model, judged):
    row = next(row for row in judged if row.kept and row.doc_id is not None)
    doc_df = docs.filter((F.col("doc_id") == row.doc_id) & (F.col("text") == row.text))
    for min_score, is_kept in [
        (row.log_ratio, True),
        (math.nextafter(row.log_ratio, 9), False),
    ]:
        adjusted = replace(model, min_score=min_score)
        assert (
            adjusted.transform(doc_df).first().kept
            == doc_df.select(adjusted.keeps()).first()[0]
            == is_kept
        )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, model):
    scored = model.transform(spark.range(3).selectExpr("string(id) AS text"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scored))


def test_falls_back_to_base_rules_without_trusted_text(docs):
    model = QualityRules("good", bucket_bits=4).fit(docs.limit(0))
    assert model.transform(docs.limit(0)).isEmpty()
    assert (
        model.transform(docs).filter("log_ratio != 0 OR kept = base_failed").isEmpty()
    )
