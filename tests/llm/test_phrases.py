import logging
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tabforge.llm import phrases
from tabforge.llm.bloom import build_bloom_filter
from tabforge.llm.phrases import PhraseMiner
from tabforge.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows, table

MINER = PhraseMiner(min_count=6, sample_share=0.6)
ROWS = [
    (n, prose(n, 120, "ba de"), ["aa", "bb", None, "und"][n % 4]) for n in range(40)
]
ROWS += [
    (n, "New\tYork  City Hall Park Row; new york!É x é y", "aa") for n in range(50, 57)
]
ROWS += [(60, "ha " * 12, "cc"), (61, prose("long", 30_000, "fi go hu"), "cc")]
ROWS += [(62, "five times", "dd")] * 5 + [(None, "six\vtimes 🎲 ￮, 🎲 🎲", "dd")] * 6
ROWS += [(70, text, "aa") for text in EDGE_CASE_TEXTS]


def count_phrases(rows):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + 5, len(words)) + 1)
                counts.update((lang, words[start:end]) for end in ends)
    return counts


PHRASE_COUNTS = count_phrases(ROWS)
FREQUENT_PHRASES = sorted(
    (lang, " ".join(p), f) for (lang, p), f in PHRASE_COUNTS.items() if f >= 6 or not p
)


def get_top_phrases(lang, top, percent):
    freq = {
        words: n
        for (phrase_lang, words), n in PHRASE_COUNTS.items()
        if phrase_lang == lang
    }
    candidates = {
        words: f" {' '.join(words)} "
        for words in freq
        if len(words) > 1 and freq[words] >= 6
    }
    rows = []
    for words, text in candidates.items():
        superphrases = (
            longer for longer, other in candidates.items() if text in other != text
        )
        if any(100 * freq[longer] >= percent * freq[words] for longer in superphrases):
            continue
        split_counts = [
            (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
        ]
        scores = [
            1000 * freq[words] * freq[()] // (left * right)
            for left, right in split_counts
        ]
        min_score_split = split_counts[scores.index(min(scores))]
        rows.append((text[1:-1], freq[words], *min_score_split, freq[()], min(scores)))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(lang, rank, *row) for rank, row in enumerate(rows[:top], start=1)]


@pytest.mark.parametrize(
    ("top", "percent", "broadcast_bytes"), [(2_000, 100, 2**20), (7, 50, 0)]
)
def test_collocations_match_brute_force(
    spark, monkeypatch, top, percent, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    languages = sorted({lang for lang, _ in PHRASE_COUNTS})
    expected = [
        row for lang in languages for row in get_top_phrases(lang, top, percent)
    ]
    assert (
        collect_sorted_rows(MINER.collocations(documents(spark, ROWS), top, percent))
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "n_passes"),
    [
        ({"sample_share": 1}, 1),
        ({"sample_share": 0, "reach": 0}, 5),
        ({"sample_share": 0, "reach": 1}, 3),
        ({"sample_share": 0.1, "reach": 3}, 2),
        ({"filter_bytes": 8}, 1),
    ],
)
def test_candidate_settings_only_affect_pass_count(spark, caplog, settings, n_passes):
    with caplog.at_level(logging.INFO, phrases.log.name):
        frequent_df = replace(MINER, **settings).frequent(
            documents(spark, ROWS, partitions=5)
        )
    assert collect_sorted_rows(frequent_df) == FREQUENT_PHRASES
    assert len(caplog.records) == n_passes


def test_pass_counts_candidates_and_negative_border_with_few_false_positives(spark):
    miner = replace(MINER, sample_share=1)
    docs = documents(spark, ROWS).fillna("und", "lang")
    candidate_filters = [miner._proposing(miner._sampled(docs), reach=0)]
    counts_df = (
        replace(miner, min_count=1)
        ._counted(docs, candidate_filters)
        .select("lang", "phrase", "f")
    )
    required = {
        (lang, " ".join(words), freq)
        for (lang, words), freq in PHRASE_COUNTS.items()
        if len(words) < 2
        or min(PHRASE_COUNTS[lang, words[1:]], PHRASE_COUNTS[lang, words[:-1]]) >= 6
    }
    actual = set(collect_sorted_rows(counts_df))
    assert (
        required <= actual
        and len(actual) < 1.02 * len(required) < len(PHRASE_COUNTS) / 2
    )


def test_rare_phrases_in_first_negative_border_are_not_shuffled_as_text(
    spark, monkeypatch
):
    def bundles_spy(texts, *args):
        n_shuffled.add(len(texts))
        return original_bundles(texts, *args)

    n_shuffled = spark.sparkContext.accumulator(0)
    original_bundles = phrases._bundles
    monkeypatch.setattr(phrases, "_bundles", bundles_spy)
    monkeypatch.setattr(phrases, "TAGS_PER_DISPATCH", 500, raising=False)
    # 40 frequent synthetic words form 1,600 bigrams that each occur once.
    rows = [(a, ". ".join(f"w{a} w{b}" for b in range(40)), "aa") for a in range(40)]
    frequent_df = replace(MINER, sample_share=1).frequent(documents(spark, rows))
    assert collect_sorted_rows(frequent_df) == sorted(
        [("aa", "", 3_200), *[("aa", f"w{n}", 80) for n in range(40)]]
    )
    assert 40 < n_shuffled.value < 400


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**14 + 1
    left = 3 * 10**14 + 3
    right = 10**15 + 7
    total = 9 * 10**15 + 62
    rows = [
        ("aa", "x y", freq),
        ("aa", "x", left),
        ("aa", "y", right),
        ("aa", "", total),
    ]
    counts_df = table(spark, rows, "lang string, phrase string, f bigint")
    bigram_df = counts_df.where("phrase = 'x y'").selectExpr(
        "*", "array('x', 'y') AS words"
    )
    assert phrases._min_split_scores(bigram_df, counts_df).first().score == 2_999


def test_input_without_words_returns_no_collocations(spark):
    for rows in ([], [(1, None), (2, " .,\n")]):
        assert MINER.collocations(documents(spark, rows)).collect() == []


def test_bloom_filter_membership_false_positive_rate_and_size_limit(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    hashes = hashes_df.toPandas().sort_values("id").hash.to_numpy().view(np.uint64)
    large, small = (
        build_bloom_filter(hashes_df.where("id < 5000"), size)
        for size in (2**20, 4_000)
    )
    assert (
        large.holds(hashes[:5_000]).all() and large.holds(hashes[5_000:]).mean() < 0.005
    )
    assert small.holds(hashes[:5_000]).all() and small.words.nbytes == 4_000
