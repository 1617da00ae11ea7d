import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabforge.llm.passage_dedup import PassageDedup
from tabforge.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, prose, words_of
from tests.support import settings_changed


def brute_force_dedup(docs_df, min_words):
    """Return (doc_id, retained words, repeated word count, removed word count) for each row."""
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    rows = [
        tuple(row)
        for row in docs_df.select("doc_id", "text").orderBy(sort_keys).collect()
    ]
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for row in dict.fromkeys(rows):
        words = words_of(row[1])
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append((row, start))
    for occurrences in ngram_index.values():
        for positions_by_row, matches in (
            (repeated, occurrences * (len(occurrences) > 1)),
            (removed, occurrences[1:]),
        ):
            for row, start in matches:
                positions_by_row[row].update(range(start, start + min_words))
    return [
        (
            row[0],
            [
                word
                for position, word in enumerate(words_of(row[1]))
                if position not in removed[row]
            ],
            len(repeated[row]),
            len(removed[row]),
        )
        for row in rows
    ]


def summary(rows):
    return sort_rows(
        (row.doc_id, words_of(row.text), row.n_repeated_words, row.n_removed_words)
        for row in rows
    )


def test_removes_duplicate_passages_at_exact_word_boundaries(spark):
    passages = {n: prose(f"passage {n}", n) for n in (49, 50, 51, 200)}
    rows = [
        (
            10 * n + copy,
            f"{prose((n, copy), 60)} é{copy} {passage}\n\n🎲{copy} {prose(copy, 9)}",
        )
        for n, passage in passages.items()
        for copy in range(3)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (1, prose("long", 30_000)),
    ]
    rows += [
        (None, re.sub(r"\s", " \t", passages[200])),
        (2, f"{prose(2, 70)} x {prose(2, 70)}"),
    ]
    docs_df = documents(spark, rows).withColumn("original", F.col("text"))
    actual = PassageDedup().annotate(docs_df).collect()
    assert summary(actual) == sort_rows(brute_force_dedup(docs_df, 50))
    assert {row.n_removed_words for row in actual} == {0, 50, 51, 70, 200}
    for row in actual:
        remaining_text = row.original
        for span in reversed(row.removed_spans):
            remaining_text = remaining_text[: span.start] + remaining_text[span.end :]
        assert (row.text, row.cut) == (remaining_text, "extra")


def test_finds_all_matches_when_prefix_groups_span_batches_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(60)]
    texts += [
        f"{prose(n, 4)} {prose('hot', 12)} {prose(-n, 4)}" for n in range(120)
    ] + ["z " * 99]
    docs_df = documents(
        spark, [(rng.choice([None, *range(150)]), text) for text in texts * 2]
    )
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = PassageDedup(min_words=8, head_words=3).annotate(docs_df).collect()
    assert summary(actual) == sort_rows(brute_force_dedup(docs_df, 8))


def test_drops_only_documents_emptied_by_deduplication(spark):
    text = prose(1, 80)
    docs_df = documents(
        spark, [(1, text), (1, text), (2, f" {text}\n"), (3, None), (4, " ")]
    )
    deduplicated_df = PassageDedup().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        docs_df.filter("doc_id != 2").collect()
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert PassageDedup().annotate(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="head_words"):
        PassageDedup(min_words=20).annotate(documents(spark, []))
