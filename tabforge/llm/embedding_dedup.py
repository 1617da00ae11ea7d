"""Near-duplicate detection among embeddings, by tiled comparison along principal axes.

Unit vectors are rotated onto their principal axes, which puts most of a dot product into its first
terms. Each group is sorted along the first axis and cut into tiles, and tiles too far apart on it
never meet. Two tiles accumulate their dot products a few axes at a time. What the remaining axes
can add is at most the product of the two remaining norms, so a vector drops out as soon as none of
its pairs can reach the threshold. The rest is checked on the original values.

The tiles miss no link, but where no axis stands out their work grows with the square of a group.
On request, a large group is first dealt to the cells of an approximate index (see ``cell_index``),
and each cell is tiled on its own. A pair counts in the first cell that it shares.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import col
from tabforge.llm.arrays import to_list_array
from tabforge.llm.cell_index import CellIndex
from tabforge.llm.components import (
    find_connected_components,
    find_local_roots,
    with_component_minimum,
)
from tabforge.operators.joins import Measured, join_lookup
from tabforge.operators.windows import apply_window

# A tile's reach is lengthened by this much, so that rounding in the rotation cannot cost a link.
TOLERANCE = 1e-9
# Bounds are added up in single precision, which costs them less than this for each axis.
TOLERANCE_PER_AXIS = 2.0**-20
ROWS_PER_STRIP = 64
GROUP_KEY = ("label", "length")
CELL_KEY = (*GROUP_KEY, "cell")


@dataclass(frozen=True)
class Tile:
    """Vectors as given, rotated to unit length, and with the norms of what follows each axis.

    ``earlier`` has each vector's cells that come before the tile's own, and NaN for the others.
    """

    nodes: np.ndarray
    copies: np.ndarray
    earlier: np.ndarray
    vectors: np.ndarray
    rotated: np.ndarray
    rest: np.ndarray
    _terms: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, members: pa.StructArray, axes: np.ndarray) -> "Tile":
        """Unpack structs of ``node, copies, earlier, vector``."""
        nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        earlier = np.array(members.field("earlier").flatten(), float).reshape(
            len(nodes), -1
        )
        vectors = _to_scaled_matrix(members.field("vector"))
        rotated = _project_onto_axes(vectors, axes)
        rest = np.sqrt(
            np.cumsum(np.pad(rotated, ((0, 0), (0, 1)))[:, ::-1] ** 2, axis=1)
        )[:, ::-1]
        return cls(nodes, copies, earlier, vectors, *map(np.float32, (rotated, rest)))

    def terms(self, places: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Some vectors along a range of axes, then their norms after and before that range."""
        if (start, stop) not in self._terms:
            parts = [self.rotated[:, start:stop], self.rest[:, [stop, start]]]
            self._terms[start, stop] = np.ascontiguousarray(np.hstack(parts))
        return self._terms[start, stop].take(places, axis=0)


@dataclass(frozen=True)
class TileComparison:
    """What a task does with pairs of tiles."""

    axes: np.ndarray
    min_cosine: float
    axes_per_step: int

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per pair of tiles and linked node ``a``: its links there, and a node ``b`` it reaches.

        Those rows connect what the links connect, so the links themselves never leave the task,
        which holds those of one strip at a time.
        """
        for batch in batches:
            for members, others in zip(batch["members"], batch["others"]):
                left = Tile.of(members.values, self.axes)
                right = Tile.of(others.values, self.axes) if others.is_valid else left
                yield self._summary(left, right)

    def _summary(self, left: Tile, right: Tile) -> pa.RecordBatch:
        nodes = np.concatenate([left.nodes, right.nodes])
        copies = np.concatenate([left.copies, right.copies])
        n = np.zeros(len(nodes))
        roots = np.arange(len(nodes))
        for a, b in self._links(left, right):
            b += 0 if left is right else len(left.nodes)
            n += np.bincount(a, copies[b], len(nodes)) + np.bincount(
                b, copies[a], len(nodes)
            )
            roots = find_local_roots(len(nodes), roots[a], roots[b])[roots]
        return pa.record_batch(
            {"a": nodes, "n": n.astype(int), "b": nodes[roots]}
        ).filter(n > 0)

    def _links(self, left: Tile, right: Tile) -> Iterator[np.ndarray]:
        """The positions of the linked pairs, a strip of the left tile at a time."""
        for first in range(0, len(left.nodes), ROWS_PER_STRIP):
            rows = np.arange(first, min(first + ROWS_PER_STRIP, len(left.nodes)))
            columns = np.arange(first if left is right else 0, len(right.nodes))
            rows, columns = self.survivors(left, rows, right, columns)
            if not len(rows):
                continue
            x, y = left.vectors[rows], right.vectors[columns]
            cosines = (
                x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
            )
            is_new_link = cosines >= self.min_cosine
            for own, other in product(left.earlier[rows].T, right.earlier[columns].T):
                is_new_link &= own[:, None] != other
            row, column = np.nonzero(is_new_link)
            pairs = np.stack([rows[row], columns[column]])
            yield pairs[:, pairs[0] < pairs[1]] if left is right else pairs

    def survivors(
        self, left: Tile, rows: np.ndarray, right: Tile, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of both sides that have a pair which no step's bound rules out.

        A bound starts at 1. In one matrix product, a step adds the products along its axes and
        that of the norms after them, and takes back that of the norms before them.
        """
        length = left.rotated.shape[1]
        needed = self.min_cosine - TOLERANCE_PER_AXIS * length
        earlier = np.float32(1)
        if left is right:
            earlier = np.where(rows[:, None] == columns, np.float32(-np.inf), earlier)
        for start in range(0, length, self.axes_per_step):
            stop = min(start + self.axes_per_step, length)
            own = left.terms(rows, start, stop)
            own[:, -1] *= -1
            bounds = own @ right.terms(columns, start, stop).T
            bounds += earlier
            live_rows = bounds.max(axis=1) >= needed
            live_columns = bounds.max(axis=0) >= needed
            rows = rows[live_rows]
            columns = columns[live_columns]
            if not len(rows):
                break
            earlier = bounds.compress(live_columns, axis=1)[live_rows]
        return rows, columns


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with equal, non-null ``label`` whose cosine is ``min_cosine`` or more.

    Vectors that are null, empty or zero, or hold a null or non-finite value, link with nothing,
    and neither do vectors of different lengths. Equal vectors are compared once, and always link
    with each other. Every row counts as a vector of its own, even if its id is repeated or null.
    A cosine that equals the threshold links. Other columns are ignored, and an empty table gives
    an empty result.

    Every link is found, however large a label is. A task holds two tiles at a time. A vector is
    shuffled once for each tile that its own meets, so larger tiles shuffle less.

    ``exact=False`` trades links for time. A label then gets a cell for every ``vectors_per_cell``
    distinct vectors, and each vector joins ``probes`` of them. The index is fitted on a sample of
    at most ``max_cells`` vectors. It can miss a link and never invents one. Labels so small that
    cells would save no work are still compared in full.
    """

    min_cosine: float = 0.93
    key: str = "vec_id"
    vector: str = "embedding"
    label: str = "label"
    tile_size: int = 4_096
    axes_per_step: int = 16
    exact: bool = True
    vectors_per_cell: int = 512
    probes: int = 5
    max_cells: int = 8_192

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("min_cosine must be between -1 and 1")

    def classes(self, embeddings: DataFrame) -> DataFrame:
        """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id that links lead to, and ``kept`` says that it is the
        row's own. A row with a null id is kept only if it is linked with no row that has one.
        """
        rows = embeddings.select(
            col(self.key).cast("bigint").alias("id"),
            col(self.label).alias("label"),
            col(self.vector).alias("vector"),
        )
        is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
        is_usable = (
            F.col("label").isNotNull()
            & is_finite
            & F.exists("vector", lambda x: x != 0)
        )
        halves = [
            F.xxhash64(F.lit(n), "label", "vector").alias(f"half_{n}") for n in (1, 2)
        ]
        rows = rows.withColumn("digest", F.when(is_usable, F.struct(halves)))
        nodes = self._distinct(rows)
        axes = principal_axes(nodes)
        compare = TileComparison(axes, self.min_cosine, self.axes_per_step).compare
        tile_pairs = self._tile_pairs(self._in_cells(nodes, len(axes)), axes)
        found = Measured.of(
            tile_pairs.mapInArrow(compare, "a bigint, n bigint, b bigint")
        ).rows
        degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
        linked = (
            nodes.join(degrees, "node", "left")
            .withColumn("n_links", F.zeroifnull("n") + F.col("copies") - 1)
            .filter("n_links > 0")
            .select("node", "digest", "n_links", "first")
        )
        results = with_component_minimum(
            linked, find_connected_components(found), "first"
        )
        component_id = F.coalesce("first", "id")
        return join_lookup(rows.select("id", "digest"), results, ["digest"]).select(
            F.col("id").alias(self.key),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )

    def _distinct(self, rows: DataFrame) -> DataFrame:
        """One numbered ``node`` for each usable vector of each label."""
        return Measured.of(
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest", "label", "vector")
            .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
            .withColumns(
                {"length": F.size("vector"), "node": F.monotonically_increasing_id()}
            )
        ).rows

    def _in_cells(self, nodes: DataFrame, length: int) -> DataFrame:
        """Each node once for each ``cell`` that it joins, with its ``earlier`` cells."""
        undivided = {"cell": F.lit(0), "earlier": F.array().cast("array<int>")}
        # Cells cut the pairs by their number, and multiply them by the square of the probes.
        n_cells = F.ceil(F.count("*") / self.vectors_per_cell).alias("n_cells")
        large = nodes.filter(F.col("length") == length).groupBy(*GROUP_KEY).agg(n_cells)
        large = large.filter(F.col("n_cells") > self.probes**2)
        if self.exact or large.isEmpty():
            return nodes.withColumns(undivided)
        drawn = (
            nodes.filter(F.col("length") == length)
            .orderBy("digest")
            .limit(self.max_cells)
        )
        sample = _l2_normalize(
            _to_scaled_matrix(drawn.toArrow()["vector"].combine_chunks())
        )
        index = CellIndex.of(sample, 2 * max(self.min_cosine, 0) ** 2 - 1)
        probes = self.probes
        if len(index.pivots) <= probes**2:
            return nodes.withColumns(undivided)

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array, n_cells: pa.Array) -> pa.Array:
            units = _l2_normalize(_to_scaled_matrix(vectors))
            counts = n_cells.to_numpy()
            cells = np.empty((len(units), probes), np.int32)
            for count in np.unique(counts):
                cells[counts == count] = index.cells(
                    units[counts == count], count, probes
                )
            return to_list_array(probes * np.arange(len(cells) + 1), cells.ravel())

        sized = join_lookup(nodes, large, GROUP_KEY)
        indexed = sized.dropna(subset="n_cells")
        indexed = Measured.of(
            indexed.withColumn("cells", nearest_cells("vector", "n_cells"))
        ).rows
        earlier = F.transform("cells", lambda cell: F.when(cell < F.col("cell"), cell))
        divided = indexed.withColumn("cell", F.explode("cells")).withColumn(
            "earlier", earlier
        )
        others = sized.filter("n_cells IS NULL").withColumns(undivided)
        return others.unionByName(divided.drop("cells"))

    def _tile_pairs(self, nodes: DataFrame, axes: np.ndarray) -> DataFrame:
        """The members of every two tiles of a cell that lie near enough along the first axis."""

        @F.arrow_udf("double")
        def along_first_axis(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            places = np.zeros(len(vectors))
            for length in np.unique(lengths):
                alike = _to_scaled_matrix(vectors.filter(lengths == length))
                places[lengths == length] = _project_onto_axes(alike, axes[:, :1])[:, 0]
            return pa.array(places)

        ranked = apply_window(
            nodes.withColumn("at", along_first_axis("vector")),
            CELL_KEY,
            ["at", "node"],
            lambda groups: groups.with_running_totals({"rank": F.lit(1)}),
            sized_like=nodes,
        )
        tiles = Measured.of(
            ranked.groupBy(
                *CELL_KEY, F.expr(f"(rank_so_far - 1) div {self.tile_size} AS tile")
            ).agg(
                F.min("at").alias("low"),
                F.max("at").alias("high"),
                F.collect_list(F.struct("node", "copies", "earlier", "vector")).alias(
                    "members"
                ),
            )
        ).rows
        # Sweep along the axis: where a tile's reach ends, the last tile begun is its last partner.
        reach = F.col("high") + math.sqrt(2 - 2 * self.min_cosine + TOLERANCE)
        events = tiles.select(*CELL_KEY, "tile", F.posexplode(F.array("low", reach)))
        sweep = Window.partitionBy(*CELL_KEY).orderBy("col")
        pairs = (
            events.withColumn("last", F.max("tile").over(sweep))
            .filter("pos = 1")
            .select(
                *CELL_KEY,
                "tile",
                F.explode(F.sequence("tile", "last")).alias("partner"),
            )
        )
        members = tiles.select(*CELL_KEY, "tile", "members").hint("merge")
        partners = members.withColumnsRenamed({"tile": "partner", "members": "others"})
        met = pairs.join(members, [*CELL_KEY, "tile"]).join(
            partners, [*CELL_KEY, "partner"]
        )
        return met.select(
            "members", F.expr("IF(tile = partner, NULL, others) AS others")
        )


def principal_axes(nodes: DataFrame) -> np.ndarray:
    """As columns, the axes of the unit vectors of the commonest length, by falling energy."""
    length = nodes.agg(F.mode("length", deterministic=True)).first()[0] or 1

    def partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = (_l2_normalize(_to_scaled_matrix(batch["vector"])) for batch in batches)
        moments = np.ravel(sum(unit.T @ unit for unit in units))
        yield pa.record_batch(
            {"cell": np.arange(len(moments)), "value": moments.astype(float)}
        )

    vectors = nodes.filter(F.col("length") == length).select("vector")
    cells = vectors.mapInArrow(partial_moments, "cell bigint, value double")
    sums = cells.groupBy("cell").sum("value").toArrow()
    moments = np.zeros((length, length))
    moments.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as rows, each scaled by a power of two so that no square overflows."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _project_onto_axes(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors along the axes. Vectors of another length keep their own, which is as exact."""
    return (
        _l2_normalize(rows) @ axes
        if rows.shape[1] == len(axes)
        else _l2_normalize(rows)
    )
