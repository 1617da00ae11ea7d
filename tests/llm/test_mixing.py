import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tabforge.llm import shard_tree
from tabforge.llm.mixing import SourceMixer, with_targets
from tabforge.llm.shard_tree import sample_hypergeometric, assign_slots_to_shards
from tabforge.operators import joins, windows
from tests.llm.corpus import documents, sort_rows, prose, words_of
from tests.support import collect_sorted_rows, table

SOURCES = ["hot"] * 6 + ["Z", "b", "é", None]
ROWS = [(n, prose(n, 5 + n % 40), None, SOURCES[n % 10]) for n in range(300)]
ROWS += [
    (None, "no id here", None, "b"),
    (400, None, None, "b"),
    (401, "", None, "silent"),
]
# The last row differs from ROWS[7] only by source, so their random sort keys always tie.
ROWS += [ROWS[6], (402, prose("long", 3_000), None, "hot"), (*ROWS[7][:3], "Z")]
MIXER = SourceMixer((3, 1, 2), scale=1.5, block_words=50, blocks_per_shard=20)


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 over (value, byte width) pairs. Use width 0 for strings."""
    state = 42
    for value, width in values:
        if value is not None:
            data = (
                value.to_bytes(width, "little", signed=True)
                if width
                else value.encode()
            )
            state = xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def compute_target_sizes(sizes, weights):
    capped = set()
    while True:
        budget = 1.5 * sum(sizes) - sum(2 * sizes[n] for n in capped)
        share = budget / sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        over_cap = {
            n for n, weight in enumerate(weights) if share * weight > 2 * sizes[n]
        }
        if over_cap <= capped:
            return [
                min(share * weight, 2 * size) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def simulate_mixing_plan():
    """Build the expected plan locally: form and permute blocks, assign shards, then shuffle."""

    def hash_doc(doc, *epoch):
        return spark_xxhash64(
            (42, 4), *epoch, (doc[0], 8), (spark_xxhash64((doc[1], 0)), 8)
        )

    doc_counts = Counter(ROWS)
    sources = ["Z", "b", "hot", "silent", "é", None]
    word_counts = {doc: len(words_of(doc[1])) for doc in doc_counts}
    totals = [
        sum(word_counts[row] for row in ROWS if row[3] == source) for source in sources
    ]
    targets = compute_target_sizes(totals, [3, 1, 2] * 2)
    slots = []
    for source_no, (source, total, target) in enumerate(zip(sources, totals, targets)):
        blocks, remaining_words = defaultdict(list), math.floor(target + 0.5)
        for doc in sorted(
            (doc for doc in doc_counts if doc[3] == source and word_counts[doc]),
            key=hash_doc,
        ):
            blocks[hash_doc(doc) % math.ceil(total / 50)].append(doc)
        slots.append([])
        for epoch in range(2):
            sort_keys = {
                n: spark_xxhash64((42, 4), (epoch, 4), (source_no, 8), (n, 8))
                for n in blocks
            }
            for block in sorted(blocks, key=sort_keys.get):
                slots[-1] += [[]] * (remaining_words > 0)
                for doc in blocks[block]:
                    if (
                        n_words := min(
                            word_counts[doc],
                            math.floor(remaining_words / doc_counts[doc] + 0.5),
                        )
                    ) > 0:
                        slots[-1][-1].append((doc, epoch, n_words))
                    remaining_words -= word_counts[doc] * doc_counts[doc]

    n_blocks = sum(map(len, slots))
    draws = defaultdict(list)
    n_shards = math.ceil(n_blocks / 20)

    def assign_shards(low, high, slots_by_source):
        if high - low == 1:
            shard_draws = [
                draw
                for source_slots in slots_by_source
                for block in source_slots
                for draw in block
            ]
            position = 0
            shard_draws.sort(
                key=lambda draw: (hash_doc(draw[0], (draw[1], 4)), draw[0][3] or "")
            )
            for doc, epoch, n_words in shard_draws:
                draws[doc].append((epoch, low, position, n_words))
                position += doc_counts[doc]
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([42, low, high])
        n_left = n_blocks * middle // n_shards - n_blocks * low // n_shards
        left_counts = sample_hypergeometric(
            np.array(list(map(len, slots_by_source))), n_left, rng
        )
        assign_shards(
            low,
            middle,
            [
                source_slots[:n]
                for source_slots, n in zip(slots_by_source, left_counts)
                if source_slots[:n]
            ],
        )
        assign_shards(
            middle,
            high,
            [
                source_slots[n:]
                for source_slots, n in zip(slots_by_source, left_counts)
                if source_slots[n:]
            ],
        )

    assign_shards(0, n_shards, list(filter(None, slots)))
    source_stats = dict(zip(sources, zip(totals, map(float, targets))))
    return [
        (
            row[0],
            word_counts[row],
            *source_stats[row[3]],
            sum(d[-1] for d in draws[row]),
            row[3],
            draws[row],
        )
        for row in ROWS
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_plan_matches_simulation_regardless_of_partitioning(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(windows, "MIN_SLICED_ROWS", 20)
    plan = MIXER.plan(documents(spark, ROWS, 7 if is_large else 2)).collect()
    actual = sort_rows((*row[:-1], list(map(tuple, row.draws))) for row in plan)
    assert actual == sort_rows(
        (*row[:-1], sorted(row[-1])) for row in simulate_mixing_plan()
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    for source, target in {(row.source, row.target) for row in plan}:
        assert abs(sum(row.taken for row in plan if row.source == source) - target) <= 1


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([10, 60, 230], [3, 2, 1], [20, 120, 310]),
        ([0, 100, 100], [3, 1, 2], [0, 100, 200]),
        ([100, 100], [0, 1], [0, 200]),
    ],
)
def test_caps_targets_and_redistributes_excess(spark, sizes, weights, targets):
    sources_df = table(spark, zip(sizes, weights), "source_size bigint, weight double")
    assert collect_sorted_rows(with_targets(sources_df, 1.5, 2)) == list(
        zip(sizes, weights, targets)
    )
    with pytest.raises(ValueError, match="negative"):
        SourceMixer([*weights, -1])


@pytest.mark.parametrize("blocks_per_task", [10_000, 300])
def test_shards_split_each_quota_exactly_into_contiguous_ranges(
    spark, monkeypatch, blocks_per_task
):
    monkeypatch.setattr(shard_tree, "BLOCKS_PER_TASK", blocks_per_task)
    quotas = {0: 1_000, 2: 37, 3: 1, 4: 250}
    assigned_df = assign_slots_to_shards(
        table(spark, quotas.items(), "source_no bigint, quota bigint"), 100, 1
    )
    slots = assigned_df.toPandas().sort_values("slot")
    for source_no, source_slots in slots.groupby("source_no"):
        assert list(source_slots.slot) == list(range(quotas[source_no]))
        assert source_slots.shard.is_monotonic_increasing
    assert set(slots.shard.value_counts()) == {99, 100}
    assert slots.shard[slots.source_no == 0].value_counts().between(60, 92).all()


@pytest.mark.parametrize("unit", [1, 10**11])
def test_samples_match_hypergeometric_mean_and_variance(unit):
    rng = np.random.default_rng(0)
    counts = np.array([30, 45, 5]) * unit
    samples = np.array(
        [sample_hypergeometric(counts, 50 * unit, rng) for _ in range(4_000)]
    )
    variance = 50 * unit * 3 / 8 * 5 / 8 * 30 * unit / (80 * unit - 1)
    assert (samples.sum(axis=1) == 50 * unit).all()
    assert abs(samples[:, 0].mean() - 50 * unit * 3 / 8) < 0.06 * variance**0.5
    assert samples[:, 0].var() == pytest.approx(variance, rel=0.08)


def test_supports_distinct_source_per_document(spark):
    docs_df = spark.range(100_001).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id) AS source"
    )
    plan_df = SourceMixer([1], scale=1.5).plan(docs_df)
    assert collect_sorted_rows(plan_df.groupBy("taken").count()) == [(3, 100_001)]


def test_mix_places_full_rows_at_planned_shard_positions(spark):
    docs_df = documents(spark, ROWS)
    mixer = replace(MIXER, weights={"hot": 1, "Z": 1, None: 1}, scale=0.5)
    mixed_df = mixer.mix(docs_df, shard_column="shard", position_column="head")
    rows = mixed_df.collect()
    plan = mixer.plan(docs_df, whole_documents=True).collect()
    draw_counts = Counter(
        (draw.shard, draw.position, row.doc_id) for row in plan for draw in row.draws
    )
    expected_positions = [
        (shard, start + n, doc_id)
        for (shard, start, doc_id), count in draw_counts.items()
        for n in range(count)
    ]
    assert mixed_df.columns == docs_df.columns
    assert sorted((row.shard, row.head, row.doc_id) for row in rows) == sorted(
        expected_positions
    )
    assert {row[:4] for row in rows} <= {row for row in ROWS if row[3] in mixer.weights}
    first_shard = [row for row in rows if row.shard == 0]
    assert {row.source for row in first_shard} == set(mixer.weights)
    assert [row.head for row in first_shard] == list(range(len(first_shard)))
    assert first_shard != sorted(first_shard, key=lambda row: row.doc_id)


def test_corpus_without_words_returns_empty_mix(spark):
    assert MIXER.mix(documents(spark, [])).isEmpty()
    (row,) = MIXER.plan(documents(spark, [(None, None)])).collect()
    assert tuple(row) == (None, 0, 0, 0.0, 0, None, [])
