from itertools import combinations

import numpy as np
import pytest

from tabforge.llm.count_tree import CountTree, Points
from tabforge.llm.jaccard_join import JaccardJoin
from tabforge.operators import joins
from tabforge.runtime import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    min_id_per_component,
    sort_rows,
    prose,
    words_of,
)

JACCARD_JOIN = JaccardJoin(groups=16, tile_size=8)


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def build_corpus():
    tokens = [f"w{n}" for n in range(400)]
    texts = [prose(n, 60) for n in range(15)]
    texts += [
        replace_random_words(prose("group", 150), n % 5 + 1, n) for n in range(45)
    ]
    texts += [" ".join(tokens[start : start + 104]) for start in range(0, 120, 10)]
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 of 49 is just below it.
    texts += [
        " ".join(tokens[a:b])
        for a, b in [(250, 304), (250, 294), (320, 373), (320, 363)]
    ]
    texts += ["Two Words", "two\n\nWORDS", "two words more", "É", "é", *EDGE_CASE_TEXTS]
    texts += [
        prose("long", 20_000),
        replace_random_words(prose("long", 20_000), 300, 1),
        *[texts[0]] * 30,
    ]
    rows = list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    duplicate_id_rows = [
        rows[1],
        rows[1],
        (rows[2][0], "another text, same id"),
        (900, ""),
        (900, ""),
    ]
    return (
        rows + duplicate_id_rows + [(None, texts[3]), (None, "no id"), (None, "NO id")]
    )


ROWS = build_corpus()
SHINGLE_SETS = [shingles(text) for _, text in ROWS]
SIMILAR_PAIRS = [
    (a, b)
    for a, b in combinations(range(len(ROWS)), 2)
    if SHINGLE_SETS[a]
    and 100 * len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    >= 80 * len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
]
FIRST_IDS = min_id_per_component([doc_id for doc_id, _ in ROWS], SIMILAR_PAIRS)


@pytest.fixture(scope="module")
def results(spark):
    """Run the joins concurrently, as each mostly waits on short jobs. Disable lookup broadcasts."""
    docs_df = documents(spark, ROWS)
    actions = {
        "classes": lambda: JACCARD_JOIN.classes(docs_df).collect(),
        "kept": lambda: JaccardJoin().deduplicate(docs_df).collect(),
        "pairs": lambda: [df.collect() for df in JACCARD_JOIN.pairs(docs_df)],
        "empty": lambda: JACCARD_JOIN.classes(documents(spark, [])).collect(),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        return dict(zip(actions, run_concurrently(spark, *actions.values())))


def test_components_match_brute_force(results):
    expected = zip([doc_id for doc_id, _ in ROWS], map(len, SHINGLE_SETS), FIRST_IDS)
    assert sort_rows(results["classes"]) == sort_rows(expected)


def test_returns_all_similar_pairs_of_distinct_shingle_sets(results):
    pairs, membership = results["pairs"]
    ids = [doc_id for doc_id, _ in ROWS]
    canonical_ids = min_id_per_component(
        ids, [(a, b) for a, b in SIMILAR_PAIRS if SHINGLE_SETS[a] == SHINGLE_SETS[b]]
    )
    expected = {
        (
            *sorted([canonical_ids[a], canonical_ids[b]]),
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
            / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in SIMILAR_PAIRS
        if SHINGLE_SETS[a] != SHINGLE_SETS[b]
    }
    assert sort_rows(pairs) == sort_rows(expected) and 0.8 in {
        pair.similarity for pair in pairs
    }
    assert sort_rows(membership) == sort_rows(zip(ids, canonical_ids))


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(results):
    empty_docs = [
        (doc_id, shingle_set)
        for (doc_id, _), shingle_set in zip(ROWS, SHINGLE_SETS)
        if not shingle_set
    ]
    canonical_docs = {
        (row[0], shingle_set)
        for row, shingle_set, min_id in zip(ROWS, SHINGLE_SETS, FIRST_IDS)
        if row[0] == min_id
    }
    actual = [(row.doc_id, shingles(row.text)) for row in results["kept"]]
    assert set(actual) == canonical_docs and len(actual) == len(
        canonical_docs - set(empty_docs)
    ) + len(empty_docs)
    assert all(
        row.first == row.row == "extra" and row["a.b"] == {1: 2}
        for row in results["kept"]
    )


def test_templated_pages_require_few_comparisons_per_document(spark, monkeypatch):
    def render_page(slot_values):
        return " ".join(
            f"w{n}-{slot_values[n // 25] if n % 25 == 12 else ''}" for n in range(400)
        )

    def count_and_verify(self, candidates, points):
        comparison_counts.append(
            candidates.select("a", "b").filter("a != b").distinct().count()
        )
        return original_verify(self, candidates, points)

    comparison_counts = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    slots = np.random.default_rng(0).integers(0, 3, (1_000, 16))
    result_df = JaccardJoin(tile_size=200).classes(
        documents(spark, list(enumerate(map(render_page, slots))))
    )
    # Pages that differ in d slots share 396 - 5d of 396 shingles, meeting the threshold for d <= 8.
    edges = np.argwhere((slots[:, None] != slots).sum(axis=2) <= 8)
    assert [
        row.component_id for row in sorted(result_df.collect())
    ] == min_id_per_component(range(1_000), edges)
    assert sum(comparison_counts) < 8 * 1_000 < len(edges) / 10


def test_empty_input_returns_no_components(results):
    assert results["empty"] == []


def test_count_tree_returns_exactly_the_pairs_passing_overlap_bound():
    rng = np.random.default_rng(0)
    counts = rng.poisson(4, (600, 6)) + 1
    size = counts.sum(axis=1)
    tile = rng.integers(0, 3, 600)
    label = rng.integers(0, 5, 600)
    points = Points(tile, label, size, size - rng.integers(0, 4, 600), counts)
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    overlap = np.minimum(overlap, np.minimum.outer(points.reach, points.reach))
    candidate_mask = 100 * overlap >= 80 * (np.add.outer(size, size) - overlap)
    candidate_mask &= np.equal.outer(tile, tile) & np.not_equal.outer(label, label)
    actual = np.concatenate(list(CountTree(points).search(points, 80)), axis=1)
    assert sorted(actual[:2].T.tolist()) == np.argwhere(candidate_mask).tolist() != []
