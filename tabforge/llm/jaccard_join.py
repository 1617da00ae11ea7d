"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

1. Deduplicate identical shingle sets into one node, and prune sets that have too many unique
   shingles to reach the similarity threshold.
2. Apply prefix filtering: assign each remaining set to one bucket (*cell*) per shingle in its
   rarest-first prefix, so that any two matching sets share a cell. Work is distributed by cell,
   and large cells are split into tiles.
3. Within each tile, index the sets as points in an R-tree (see ``count_tree``) and probe it with
   other sets.
4. Verify the candidate pairs that pass the tree's bound against their actual shingles.

Clustering needs only enough edges to connect each component. Each cell's most central set (its
*hub*) therefore probes first. After that, only sets outside the cell's largest component probe:
first for their top candidates, while that keeps merging components, and then for all candidates.
A cluster of near-duplicates or templated pages then costs a few comparisons per member, and no
edge between two components is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.arrays import (
    LOWERCASE_TABLE,
    Words,
    to_list_array,
    list_offsets,
    sizes_to_offsets,
    segment_ids,
    rolling_hashes,
    ngram_starts,
    text_bytes,
    apply_text_udf,
)
from tabforge.llm.components import (
    find_connected_components,
    with_component_minimum,
    with_roots,
)
from tabforge.llm.count_tree import CountTree, Points, top_candidates
from tabforge.llm.documents import (
    DOC_KEY,
    compute_once,
    join_documents,
    select_with_key,
    unpack_row,
    pack_row,
)
from tabforge.operators.joins import Measured, join_lookup

# When pruning by unique shingles, sample this multiple of the largest allowed unique fraction.
WITNESS_MARGIN = 1.6
ENTRY_FIELDS = ("node", "label", "size", "reach", "counts")
N_TOP_CANDIDATES = 4
# Repeat the top-k search while the ratio of matched sets to probing sets is at least this high.
MIN_SUCCESS_RATE = 0.5
CANDIDATE_SCHEMA = "a bigint, b bigint, bound double, is_partial boolean"


class _ComparisonScope(Enum):
    """Which candidates a set is compared with in each of its cells."""

    HUB = auto()
    LIKELIEST = auto()
    ALL = auto()


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. A text
    that is null or has no words has an empty set and matches nothing, not even a duplicate row.
    Each component is represented by the document with the smallest id. Null ids sort last, and
    ties are broken by text hash. Only ``doc_id`` and ``text`` are read, and empty input produces
    an empty result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    groups: int = 128
    tile_size: int = 1_024

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and representative id (``component_id``)."""
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return self._classified(docs).select("doc_id", "n_shingles", component_id)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row for each component's representative, plus all rows without words.

        If the representative has several rows, keep the one that sorts first as JSON.
        """
        is_representative = F.col("first") == _document_sort_key()
        duplicates = Measured.of(
            self._classified(docs)
            .filter(F.col("first").isNotNull())
            .groupBy(*DOC_KEY)
            .agg(
                F.max(is_representative).alias("is_first"), F.count("*").alias("n_rows")
            )
            .filter("NOT is_first OR n_rows > 1")
        ).rows
        rows = select_with_key(docs, pack_row())
        deduped = join_documents(rows, duplicates.select(*DOC_KEY), "left_anti").select(
            "row"
        )
        tied_keys = duplicates.filter("is_first").select(*DOC_KEY)
        if not tied_keys.isEmpty():
            tied_rows = join_documents(rows, tied_keys, "left_semi").groupBy(*DOC_KEY)
            deduped = deduped.union(
                tied_rows.agg(F.min_by("row", F.to_json("row"))).drop(*DOC_KEY)
            )
        return unpack_row(deduped)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

        The first DataFrame has ``doc_a, doc_b, similarity`` for the representatives of two sets.
        The second maps each row's ``doc_id`` to the ``representative`` of its set.
        """
        members, sets = self._sets(docs)
        points = self._points(sets)
        edges = self._verified(
            self._candidates(points, None, _ComparisonScope.ALL), points.rows
        )
        for side in "ab":
            lookup = sets.select(
                F.col("node").alias(side), F.col("first").alias(f"first_{side}")
            )
            edges = edges.join(lookup, side)
        doc_pairs = edges.select(
            F.least("first_a", "first_b")["doc_id"].alias("doc_a"),
            F.greatest("first_a", "first_b")["doc_id"].alias("doc_b"),
            "similarity",
        )
        membership = join_lookup(members, sets.select("set_key", "first"), ["set_key"])
        representative = F.coalesce("first.doc_id", "doc_id").alias("representative")
        return doc_pairs, membership.select("doc_id", representative)

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, shingle count and component representative (``first``).

        ``first`` is null if the row's set is empty, or was pruned and has no duplicates.
        """
        members, sets = self._sets(docs)
        roots = self._roots(self._points(sets))
        lookup = with_component_minimum(
            sets.select("node", "set_key", "first"), roots, "first"
        )
        return join_lookup(members, lookup.drop("node"), ["set_key"])

    def _roots(self, points: Measured) -> Measured:
        """Find the connected components of the points, skipping redundant comparisons."""
        hub_pairs = self._candidates(points, None, _ComparisonScope.HUB)
        roots = find_connected_components(self._verified(hub_pairs, points.rows))
        scope = _ComparisonScope.LIKELIEST
        while True:
            pairs = Measured.of(self._candidates(points, roots, scope)).rows
            n_probes, is_partial = pairs.agg(
                F.count_distinct("a"), F.bool_or("is_partial")
            ).first()
            if not n_probes:
                return roots
            candidate_nodes = Measured.of(_distinct_nodes(pairs)).join_side
            edges = self._verified(
                pairs, points.rows.join(candidate_nodes, "node", "left_semi")
            )
            edges = Measured.of(edges.select("a", "b")).rows
            if n_matched := _distinct_nodes(edges).count():
                roots = find_connected_components(edges.union(roots.rows))
            if not is_partial:
                return roots
            if n_matched < MIN_SUCCESS_RATE * n_probes:
                scope = _ComparisonScope.ALL

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``set_key``, and a ``node`` per set that is duplicated or may match."""
        unique_counts = self._own_shingles(docs)
        shingled = join_documents(
            select_with_key(docs, "text"), unique_counts, "left", ["text_hash"]
        ).select(
            *DOC_KEY,
            F.zeroifnull("n_own").alias("n_own"),
            self._shingles(1).alias("shingles"),
        )
        size = F.size("shingles").cast("bigint")
        set_key = F.struct(
            *[F.xxhash64(F.lit(n), "shingles").alias(f"half_{n}") for n in (1, 2)]
        )
        can_match = size - F.col("n_own") >= self._min_overlap(size)
        members = Measured.of(
            shingled.select(
                *DOC_KEY,
                size.alias("n_shingles"),
                set_key.alias("set_key"),
                F.when(can_match, F.col("shingles")).alias("shingles"),
            )
        ).rows
        sets = (
            members.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(
                F.min(_document_sort_key()).alias("first"),
                F.count("*").alias("n_rows"),
                F.any_value("shingles", True).alias("shingles"),
            )
            .filter("n_rows > 1 OR shingles IS NOT NULL")
            .withColumn("node", F.monotonically_increasing_id())
        )
        return members.drop("shingles"), Measured.of(sets).rows

    def _own_shingles(self, docs: DataFrame) -> DataFrame:
        """Compute a lower bound on the number of shingles unique to each text.

        Only part of the hash range is sampled. That is enough to prune most texts, and the rest
        are handled by the join.
        """
        sample_fraction = WITNESS_MARGIN * (100 - self.min_percent) / 100
        return (
            select_with_key(
                docs, F.explode(self._shingles(sample_fraction)).alias("shingle")
            )
            .groupBy("shingle")
            .agg(
                F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last")
            )
            .filter("text_hash = last")
            .groupBy("text_hash")
            .agg(F.count("*").alias("n_own"))
        )

    def _points(self, sets: DataFrame) -> Measured:
        """Return the sets with enough ``shared`` shingles to match, listing those rarest first."""
        size = F.size("shingles").cast("bigint").alias("size")
        postings = sets.select("node", size, F.explode("shingles").alias("shingle"))
        frequencies = Measured.of(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        return Measured.of(
            postings.join(frequencies.rows.hint("merge"), "shingle")
            .groupBy("node", "size")
            .agg(
                rarest_first.alias("shared"),
                (F.sum("count") / F.col("size")).alias("centrality"),
            )
            .filter(F.size("shared") >= self._min_overlap(F.col("size")))
            .withColumn("counts", _count_vector("shared", self.groups))
        )

    def _candidates(
        self, points: Measured, roots: Measured | None, scope: _ComparisonScope
    ) -> DataFrame:
        """Generate candidate pairs (probe ``a``, point ``b``) not yet connected in ``roots``.

        ``is_partial`` is true on at least one row if any candidate pair may have been omitted.
        """
        if roots is None:
            labelled = points.rows.withColumn("label", F.col("node"))
        else:
            labelled = with_roots(points.rows, roots).withColumnRenamed("root", "label")
        entries = self._entries(labelled, from_hubs=scope is _ComparisonScope.HUB)
        is_top_k = scope is _ComparisonScope.LIKELIEST
        counts = points.join_side.select("node", "counts")
        search = partial(
            _search_candidates,
            self.groups,
            self.min_percent,
            N_TOP_CANDIDATES if is_top_k else None,
        )
        candidates = self._tiles(entries.join(counts, "node"), is_top_k).mapInArrow(
            search, CANDIDATE_SCHEMA
        )
        if not is_top_k:
            return candidates
        rank = F.dense_rank().over(
            Window.partitionBy("a").orderBy(F.desc("bound"), "b")
        )
        is_partial = F.bool_or(
            F.col("is_partial") | (F.col("place") > N_TOP_CANDIDATES)
        )
        return (
            candidates.withColumn("place", rank)
            .withColumn("is_partial", is_partial.over(Window.partitionBy("a")))
            .filter(F.col("place") <= N_TOP_CANDIDATES)
        )

    def _verified(self, candidates: DataFrame, points: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` for the distinct candidate pairs that meet the threshold."""
        ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        pairs = candidates.filter("a != b").select(ordered).distinct()
        shingles = points.select("node", "size", "shared").hint("merge")
        for side in "ab":
            pairs = pairs.join(
                shingles.toDF(side, f"size_{side}", f"shared_{side}"), side
            )
        overlap = compute_once(
            F.size(F.array_intersect("shared_a", "shared_b")).cast("bigint")
        )
        union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
        return (
            pairs.withColumn("overlap", overlap)
            .filter(100 * F.col("overlap") >= self.min_percent * union_size)
            .select("a", "b", (F.col("overlap") / union_size).alias("similarity"))
        )

    def _entries(self, labelled: DataFrame, from_hubs: bool) -> DataFrame:
        """Return the members of cells that span multiple components, flagging the probes.

        ``reach`` is the length of a set's shingle suffix starting at the cell's shingle. It bounds
        the overlap of any pair whose first common cell is this one. Cells with identical members
        are deduplicated, keeping the earliest.
        """
        prefix_length = (
            F.size("shared") - self._min_overlap(F.col("size")).cast("int") + 1
        )
        entries = labelled.select(
            "node",
            "label",
            "size",
            "centrality",
            F.size("shared").alias("n_shared"),
            F.posexplode(F.slice("shared", 1, prefix_length)).alias("place", "cell"),
        ).withColumn("reach", (F.col("n_shared") - F.col("place")).cast("bigint"))
        label_stats = entries.groupBy("cell", "label").agg(
            F.count("*").alias("n"),
            F.max("centrality").alias("centrality"),
            F.min("size").alias("min_size"),
            F.sum("reach").alias("reach"),
            F.bit_xor(F.xxhash64("node")).alias("roll"),
        )
        cell_stats = label_stats.groupBy("cell").agg(
            F.sum("n").alias("n_members"),
            F.max(F.struct("n", "centrality", "label")).alias("lead"),
            F.min("min_size").alias("min_size"),
            F.sum("reach").alias("reach"),
            F.bit_xor("roll").alias("roll"),
        )
        distinct_cells = Measured.of(
            cell_stats.filter("lead.n < n_members")
            .groupBy("roll", "n_members", "lead", "min_size")
            .agg(F.max_by("cell", "reach").alias("cell"))
        )
        in_largest_component = F.col("label") == F.col("lead.label")
        overlap_threshold = self.min_percent * (F.col("size") + F.col("min_size"))
        eligible = (
            entries.join(distinct_cells.join_side, "cell")
            .filter((100 + self.min_percent) * F.col("reach") >= overlap_threshold)
            .withColumn(
                "is_probe", in_largest_component if from_hubs else ~in_largest_component
            )
        )
        if from_hubs:
            return eligible.withColumn("n_probes", F.lit(1))
        # Recount after filtering so that pruned members do not inflate a cell's tile count.
        cell_counts = eligible.groupBy("cell").agg(
            F.count("*").alias("n_members"), F.count_if("is_probe").alias("n_probes")
        )
        active_cells = Measured.of(cell_counts.filter("n_probes > 0 AND n_members > 1"))
        return eligible.drop("n_members").join(active_cells.join_side, "cell")

    def _tiles(self, entries: DataFrame, is_top_k: bool) -> DataFrame:
        """Split each cell into tiles, with one row per (member block, probe block) pair.

        In a top-k search, a probe is compared only with its own member block.
        """

        def assign_blocks(count_col: str) -> tuple[Column, Column]:
            n_blocks = F.ceil(F.col(count_col) / self.tile_size)
            return F.pmod(F.xxhash64("node"), n_blocks), F.sequence(
                F.lit(0), n_blocks - 1
            )

        def make_role(
            point_block: Column, probe_block: Column, is_probe: bool
        ) -> Column:
            return F.struct(
                point_block.alias("i"),
                probe_block.alias("j"),
                F.lit(is_probe).alias("probes"),
            )

        (block_i, all_i), (block_j, all_j) = assign_blocks("n_members"), assign_blocks(
            "n_probes"
        )
        if is_top_k:
            all_i, block_j, all_j = F.array(block_i), block_i, F.array(block_i)
        as_point = F.transform(all_j, lambda j: make_role(block_i, j, False))
        as_probe = F.transform(all_i, lambda i: make_role(i, block_j, True))
        roles = F.when(F.col("is_probe"), F.concat(as_point, as_probe)).otherwise(
            as_point
        )
        entry = F.struct(*ENTRY_FIELDS)
        is_partial = (F.lit(is_top_k) & (F.col("n_members") > self.tile_size)).alias(
            "is_partial"
        )
        return (
            entries.select("cell", is_partial, *ENTRY_FIELDS, F.inline(roles))
            .groupBy("cell", "i", "j", "is_partial")
            .agg(
                F.collect_list(F.when(~F.col("probes"), entry)).alias("points"),
                F.collect_list(F.when(F.col("probes"), entry)).alias("probes"),
            )
            .filter("size(points) > 0 AND size(probes) > 0")
            .select("points", "probes", "is_partial")
        )

    def _min_overlap(self, size: Column) -> Column:
        return F.floor((self.min_percent * size + 99) / 100)

    def _shingles(self, fraction: float) -> Column:
        """Return the sorted distinct shingle hashes in the lowest ``fraction`` of hash space."""
        limit = min(int(fraction * 2**64), 2**64 - 1)
        compute_shingles = partial(_shingle_sets, n=self.shingle_words, limit=limit)
        return apply_text_udf(compute_shingles, "array<bigint>", "text")


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOC_KEY)


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _shingle_sets(texts: pa.Array, n: int, limit: int) -> pa.Array:
    data, byte_offsets = text_bytes(texts)
    words = Words.of(LOWERCASE_TABLE[data], byte_offsets)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(n - n_words, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    offsets = sizes_to_offsets(n_words + padding)
    hashes = rolling_hashes(padded, n)
    starts = ngram_starts(offsets, n)
    starts = starts[hashes[starts] <= limit]
    shingles = hashes[starts].view(np.int64)
    offsets = np.searchsorted(starts, offsets)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return to_list_array(
        np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]
    )


def _count_vector(hashes_col: str, groups: int) -> Column:
    @F.arrow_udf("array<int>")
    def count_by_group(sets: pa.Array) -> pa.Array:
        bins = (
            segment_ids(list_offsets(sets)) * groups
            + sets.flatten().to_numpy() % groups
        )
        counts = np.bincount(bins, minlength=len(sets) * groups).astype(np.int32)
        return to_list_array(groups * np.arange(len(sets) + 1), counts)

    return count_by_group(hashes_col)


def _search_candidates(
    groups: int,
    min_percent: int,
    n_likeliest: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each batch of tiles in one tree and yield the candidate pairs that pass its bound.

    If ``n_likeliest`` is set, keep up to ``n_likeliest + 1`` pairs per probe so that the caller
    can detect truncation. A probe that searched only part of its cell emits a self-pair with
    ``is_partial`` set.
    """

    def unpack_tiles(tiles: pa.Array) -> tuple[np.ndarray, Points]:
        *scalar_columns, counts = tiles.flatten().flatten()
        nodes, *point_fields = [column.to_numpy() for column in scalar_columns]
        counts = counts.flatten().to_numpy().reshape(-1, groups)
        return nodes, Points(segment_ids(list_offsets(tiles)), *point_fields, counts)

    for batch in batches:
        point_nodes, points = unpack_tiles(batch["points"])
        probe_nodes, probes = unpack_tiles(batch["probes"])
        candidates = CountTree(points).search(probes, min_percent)
        if n_likeliest:
            candidates = [top_candidates(candidates, n_likeliest + 1)]
        for probe, point, bound in candidates:
            yield _candidate_batch(probe_nodes[probe], point_nodes[point], bound, False)
        partial_nodes = probe_nodes[np.array(batch["is_partial"])[probes.tile]]
        yield _candidate_batch(
            partial_nodes, partial_nodes, np.zeros(len(partial_nodes)), True
        )


def _candidate_batch(
    a: np.ndarray, b: np.ndarray, bound: np.ndarray, is_partial: bool
) -> pa.RecordBatch:
    flags = np.full(len(a), is_partial)
    return pa.record_batch({"a": a, "b": b, "bound": bound, "is_partial": flags})
