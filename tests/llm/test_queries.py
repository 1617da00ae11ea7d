"""Test the queries and corpus pipeline with production settings on the supplied tables."""

import math
import zlib
from collections import Counter
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabforge.cli import get_module_queries
from tabforge.llm import __main__ as command_line
from tabforge.llm import queries
from tabforge.llm.quality_classifier import QualityModel
from tabforge.plans import sql_definition
from tabforge.runtime import run_concurrently
from tabforge.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    words_of,
)
from tests.support import assert_same_table, run_sql, table

NOTICES = {
    "All rights reserved": "proprietary",
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "GNU General Public License": "gpl",
    "MIT License": "mit",
}


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Run all queries concurrently, since they mostly wait on short Spark jobs."""

    def run_query(query):
        return query(spark, small_dir).toArrow()

    query_fns = get_module_queries(queries).values()
    return dict(
        zip(
            query_fns,
            run_concurrently(
                spark, *[partial(run_query, query) for query in query_fns]
            ),
        )
    )


@pytest.fixture(scope="module")
def joined(results, small_dir):
    """Return a function that joins a query result to the documents and their labels."""
    docs, labels = (
        pd.read_parquet(table_path(small_dir, n)) for n in ("documents", "labels")
    )

    def join_with_documents(query):
        result = results[query].to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        labelled_docs = docs.merge(labels, how="left")
        return result.merge(labelled_docs, on="doc_id", suffixes=("", "_given"))

    return join_with_documents


def compute_hash_buckets(ids, n_buckets):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize(
    "query", list(filter(sql_definition, get_module_queries(queries).values()))
)
def test_queries_match_sql_definitions(results, small_dir, query):
    expected = run_sql(sql_definition(query), small_dir, ["documents", "embeddings"])
    assert_same_table(results[query], expected)


def test_likelihood_ratio_rejects_low_quality_text_that_passes_base_rules(joined):
    rows = joined(queries.quality_verdicts)
    assert not rows.kept[rows.base_failed].any()
    pass_rates = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.3


def test_source_mix_meets_per_source_targets(joined):
    rows = joined(queries.source_mix)
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5


def test_language_detection_holdout_accuracy(joined):
    rows = joined(queries.languages)
    assert (rows.held_out == (compute_hash_buckets(rows.doc_id, 3) == 1)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.97


def test_quality_classifier_holdout_accuracy(joined):
    rows = joined(queries.quality_scores)
    assert (rows.held_out == (compute_hash_buckets(rows.doc_id, 5) == 0)).all()
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (rows.predicted == rows.quality)[
        rows.held_out & rows.quality.notna()
    ].mean() >= 0.95


def test_detected_licenses_match_injected_notices(joined):
    for row in joined(queries.license_findings).itertuples():
        assert set(row.licenses) == {
            name for notice, name in NOTICES.items() if notice in row.text
        }


def test_passage_deduplication_removes_all_words_from_later_duplicates(joined):
    rows = joined(queries.repeated_passages).sort_values("doc_id")
    n_words = rows.text_given.map(words_of).map(len)
    assert (rows.text.map(words_of).map(len) == n_words - rows.n_removed_words).all()
    assert (rows.n_removed_words == n_words)[
        rows.text_given.duplicated() & (n_words >= 50)
    ].all()


def test_all_texts_round_trip_and_all_tokens_are_assigned_to_sections(joined):
    assert joined(queries.sentence_pieces).round_trip.all()
    for row in joined(queries.token_counts).itertuples():
        assert sum(section["n_tokens"] for section in row.sections) == row.n_tokens
        assert row.sections[-1]["end"] == len(row.text)


def test_cli_writes_query_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["token_counts", "--data", tiny_dir, "--output", str(tmp_path / "counts")]
    )
    assert pd.read_parquet(tmp_path / "counts").n_tokens.sum() > 0


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    make_text = partial(prose, syllables="ba de fi go")
    clean = [make_text(n, 120) for n in range(30)]
    # Synthetic text, deliberately corrupted for testing.
    corrupted = prose("junk", 3_000, "ba de").upper()
    overlapping = " ".join([make_text(34, 80), *words_of(clean[2])[:60]])
    texts = [
        *clean,
        corrupted,
        clean[0],
        replace_random_words(clean[1], 1, 1),
        make_text(33, 9_000),
        overlapping,
    ]
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    rows += [
        rows[3],
        (None, make_text("no id", 50)),
        *[(99, t) for t in EDGE_CASE_TEXTS],
    ]
    for name, docs in [("full", rows), ("empty", [])]:
        labels = [(n, 1) for n in range(20) if docs] + [(None, 1), (30, None)]
        documents(spark, docs).write.parquet(table_path(tmp_path / name, "documents"))
        labels_df = table(spark, labels, "doc_id bigint, quality int")
        labels_df.write.parquet(table_path(tmp_path / name, "labels"))

    inputs, files = [], []

    def stage_spy(stage, spark, docs, data_dir):
        if data_dir.endswith("full"):
            inputs.append(docs.collect())
            files[:] = [
                (file, pd.read_parquet(file).doc_id) for file in docs.inputFiles()
            ]
        return stage(spark, docs, data_dir)

    stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    runs = [
        partial(corpus_pipeline.run, spark, str(tmp_path / name))
        for name in ("full", "empty")
    ]
    encoded, empty_result = (
        result.collect() for result in run_concurrently(spark, *runs)
    )

    raw, filtered, deduped, trimmed, mixed = (
        Counter(row.doc_id for row in stage_rows) for stage_rows in inputs
    )
    assert set(raw - filtered) == {30, 99}
    assert filtered - deduped == Counter([3, 31, 32]) and trimmed == deduped
    (trimmed_row,) = [row for row in inputs[3] if row.doc_id == 34]
    assert (len(words_of(trimmed_row.text)), trimmed_row.n_chars) == (
        80,
        len(trimmed_row.text),
    )
    assert set(mixed) <= set(trimmed) and max(mixed.values()) == 2
    assert all(
        stage_rows[0].asDict().keys() == inputs[0][0].asDict().keys()
        for stage_rows in inputs
    )
    assert Counter(row.doc_id for row in encoded) == mixed
    assert all(row.round_trip for row in encoded) and empty_result == []
    for file, ids in files:
        shard_rows = sorted(
            (r.position, r.doc_id) for r in encoded if f"part-{r.shard:05}" in file
        )
        assert shard_rows == [
            (n, None if pd.isna(doc_id) else doc_id) for n, doc_id in enumerate(ids)
        ]
    assert mixed[33] and sum(len(ids) for _, ids in files) == len(encoded)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tiny_dir):
    long_text = prose("long", 9_000)
    short_text = prose("plain", 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (None, short_text),
        (8, short_text),
        (8, short_text),
    ]
    docs = documents(spark, rows)
    runs = [
        partial(stage, spark, docs, tiny_dir) for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, *runs)
    assert all(result.columns == docs.columns for result in results[:-1])
    filtered, deduped, trimmed, mixed = (
        Counter(row[:2] for row in r.collect()) for r in results[:-1]
    )
    assert (
        set(filtered) <= set(rows[6:])
        and filtered[8, short_text] == 2 * filtered[None, short_text]
    )
    assert deduped == Counter([*rows[:7], (8, short_text)])
    assert trimmed == Counter([*rows[:7], *rows[-2:]])
    assert set(mixed) == set(rows[3:]) and mixed[8, short_text] in (2, 4)
    encoded = results[-1].collect()
    assert Counter(row.doc_id for row in encoded) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        row.round_trip and (row.piece_ids is None) == (row.doc_id == 0)
        for row in encoded
    )


def test_quality_score_threshold_is_inclusive(spark, tiny_dir, monkeypatch):
    def stub_transform(_, docs):
        score = F.when(F.col("doc_id") % 2 == 0, 0.3).otherwise(math.nextafter(0.3, 0))
        return docs.withColumns({"score": score, "attention": F.array()})

    monkeypatch.setattr(QualityModel, "_transform", stub_transform)
    assert (
        queries.quality_scores(spark, tiny_dir)
        .where("predicted = doc_id % 2")
        .isEmpty()
    )
