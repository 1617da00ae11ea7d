"""Mix corpus sources into shuffled shards according to target weights.

Each source's documents are hashed into blocks. The blocks are permuted once per epoch, and each
position in the resulting sequence is a *slot*. A source's quota is the number of slots needed to
reach its target, and ``shard_tree`` splits the quotas across shards. Each shard samples the blocks
in its slots and shuffles their documents. A document's contribution to the mix is the sum of its
draws across all shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabforge.llm.documents import (
    DOC_KEY,
    select_with_key,
    merge_documents,
    unpack_row,
    pack_row,
    words,
)
from tabforge.llm.shard_tree import assign_slots_to_shards
from tabforge.operators.joins import Measured, join_lookup
from tabforge.operators.ordering import with_rank
from tabforge.operators.windows import apply_window
from tabforge.runtime import create_small_df

SAMPLING_KEY = (*DOC_KEY, "source")
BLOCK_KEY = ["source_no", "block"]


@dataclass(frozen=True)
class SourceMixer:
    """Sample ``scale`` times the corpus word count, allocated across sources by weight.

    ``weights`` is either a mapping from ``source`` to weight (zero if missing) or a sequence that
    is cycled over the sources in code point order. Null is a separate source and sorts last. Each
    source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the
    others. The number of sources is unbounded. Blocks average ``block_words`` words.

    Texts without words are never sampled, and long texts are not split across blocks. Duplicate
    rows (same id, text and source) are all counted and are sampled together. Ties in the random
    order are broken by ascending id and then source, so the result depends only on the rows and
    the seed. Empty input produces an empty mix.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2_048
    blocks_per_shard: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min([*weights, self.scale, self.max_epochs]) < 0:
            raise ValueError("weights, scale and max_epochs must not be negative")

    def plan(self, docs: DataFrame, whole_documents: bool = False) -> DataFrame:
        """Return the sampling plan for each input row.

        The columns are ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source),
        ``taken``, ``source`` and ``draws``, a list of ``epoch, shard, position, words``. The
        document that reaches a target is partially sampled, which meets the target to within one
        word per copy of that document. With ``whole_documents`` it is either fully included or
        skipped, whichever is closer to the target. Duplicate rows report the first copy's position.
        """
        units = self._units(docs)
        shard_window = Window.partitionBy("shard").orderBy(*self._shuffle_order())
        draw = F.struct("epoch", "shard", "position", "words")
        unit_draws = (
            self._draws(units, whole_documents)
            .withColumn("position", _sum_before("copies", shard_window))
            .groupBy("unit_no")
            .agg(
                F.sum("words").alias("taken"),
                F.sort_array(F.collect_list(draw)).alias("draws"),
            )
        )
        draw_columns = {
            "taken": F.zeroifnull("taken"),
            "draws": F.ifnull("draws", F.array()),
        }
        return (
            units.join(unit_draws.hint("merge"), "unit_no", "left")
            .withColumns(
                draw_columns | {"copy": F.explode(F.sequence(F.lit(1), "copies"))}
            )
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "draws"
            )
        )

    def mix(
        self,
        docs: DataFrame,
        shard_column: str | None = None,
        position_column: str | None = None,
    ) -> DataFrame:
        """Return one complete row of ``docs`` per draw, grouped by shard and shuffled within it.

        All columns pass through unchanged. If set, ``shard_column`` and ``position_column`` add or
        replace columns for the shard number and the row's position in it, both zero-based.
        """
        grouped_draws = self._draws(self._units(docs), whole_documents=True).groupBy(
            *SAMPLING_KEY
        )
        unit_draws = grouped_draws.agg(
            F.collect_list(F.struct("epoch", "shard")).alias("draws")
        )
        sampled = merge_documents(
            select_with_key(docs, "source", pack_row()),
            unit_draws,
            "inner",
            SAMPLING_KEY,
        )
        shard_window = Window.partitionBy("shard").orderBy(*self._shuffle_order())
        shuffled = (
            sampled.select(*SAMPLING_KEY, "row", F.inline("draws"))
            .repartition("shard")
            .withColumn(
                "position", (F.row_number().over(shard_window) - 1).cast("bigint")
            )
            .sortWithinPartitions("shard", "position")
        )
        aliases = {"shard": shard_column, "position": position_column}
        return unpack_row(
            shuffled, **{alias: F.col(name) for name, alias in aliases.items() if alias}
        )

    def _units(self, docs: DataFrame) -> DataFrame:
        """Deduplicate rows into sampling units with a copy count, block and source statistics."""
        doc_sizes = select_with_key(
            docs, "source", F.size(words("text")).cast("bigint").alias("size")
        )
        units = Measured.of(
            doc_sizes.groupBy(*SAMPLING_KEY, "size").agg(F.count("*").alias("copies"))
        ).rows
        units = units.withColumn("length", F.col("size") * F.col("copies"))
        totals = units.groupBy("source").agg(F.sum("length").alias("source_size"))
        sources = self._weighted(
            with_rank(totals, [F.asc_nulls_last("source")], "source_no", 0)
        )
        targets = with_targets(sources, self.scale, self.max_epochs).drop("weight")
        n_blocks = F.greatest(F.ceil(F.col("source_size") / self.block_words), F.lit(1))
        id_columns = {
            "block": F.pmod(self._lot(*DOC_KEY), n_blocks),
            "unit_no": F.monotonically_increasing_id(),
        }
        return Measured.of(
            join_lookup(units, targets, ["source"]).withColumns(id_columns)
        ).rows

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            schema = "source string, weight double"
            weight_lookup = create_small_df(
                sources.sparkSession, self.weights.items(), schema
            )
            return join_lookup(sources, weight_lookup, ["source"]).fillna(0.0, "weight")
        weights = F.lit(list(map(float, self.weights)))
        weight_index = (F.col("source_no") % len(self.weights)).cast("int")
        return sources.withColumn("weight", weights[weight_index])

    def _draws(self, units: DataFrame, whole_documents: bool) -> DataFrame:
        """Return one row per draw of a sampling unit, with its ``epoch, shard, words``."""
        non_empty_units = units.filter("size > 0")
        slots = self._slots(non_empty_units)
        quotas = slots.groupBy("source_no").agg(F.count("*").alias("quota"))
        shards = assign_slots_to_shards(quotas, self.blocks_per_shard, self.seed)
        blocks = shards.join(slots.hint("merge"), ["source_no", "slot"])
        block_window = Window.partitionBy(*BLOCK_KEY).orderBy(
            self._lot(*DOC_KEY), *DOC_KEY
        )
        return (
            non_empty_units.withColumn("offset", _sum_before("length", block_window))
            .join(blocks.hint("merge"), BLOCK_KEY)
            .withColumn(
                "words",
                _words_drawn(F.col("wanted") - F.col("offset"), whole_documents),
            )
            .filter("words > 0")
        )

    def _slots(self, units: DataFrame) -> DataFrame:
        """Return each required ``slot`` with its ``epoch``, ``block`` and remaining word count."""
        epochs = F.sequence(
            F.lit(0), F.ceil(F.col("goal") / F.col("source_size")).cast("int") - 1
        )
        epoch_blocks = Measured.of(
            units.withColumn("goal", F.round("target").cast("bigint"))
            .filter("goal > 0")
            .groupBy(*BLOCK_KEY, "source_size", "goal")
            .agg(F.sum("length").alias("length"))
            .withColumn("epoch", F.explode(epochs))
        ).rows
        increments = {"slots": F.lit(1), "words": F.col("length")}
        order = ["epoch", self._lot("epoch", *BLOCK_KEY), "block"]
        permuted = apply_window(
            epoch_blocks,
            ["source_no"],
            order,
            lambda groups: groups.with_running_totals(increments),
        )
        slots = permuted.selectExpr(
            *BLOCK_KEY,
            "epoch",
            "slots_so_far - 1 AS slot",
            "goal - words_so_far + length AS wanted",
        )
        return Measured.of(slots.filter("wanted > 0")).rows

    def _shuffle_order(self) -> list[Column | str]:
        return [self._lot("epoch", *DOC_KEY), *SAMPLING_KEY, "epoch"]

    def _lot(self, *columns: str) -> Column:
        return F.xxhash64(F.lit(self.seed), *columns)


def with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``scale`` times the total size, by ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``. Each iteration finds the sources
    that reach their cap at the current words per unit weight and redistributes their shortfall.
    """
    cap = F.col("source_size") * float(max_epochs)
    per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * per_weight)
        groups = sources.groupBy(is_capped, "weight").agg(
            F.count("*"), F.sum("source_size")
        )
        budget = Fraction(0)
        uncapped_weight = Fraction(0)
        n_capped = 0
        for capped, weight, n_sources, size in groups.collect():
            budget += size * (Fraction(scale) - capped * Fraction(max_epochs))
            uncapped_weight += (not capped) * n_sources * Fraction(weight)
            n_capped += capped * n_sources
        if n_capped <= prev_n_capped:
            share = F.when(F.col("weight") > 0, F.col("weight") * per_weight).otherwise(
                0.0
            )
            return sources.withColumn("target", F.least(cap, share))
        per_weight = float(budget / uncapped_weight) if uncapped_weight else math.inf
        prev_n_capped = n_capped


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _words_drawn(remaining_words: Column, whole_documents: bool) -> Column:
    if whole_documents:
        return F.when(2 * remaining_words >= F.col("length"), F.col("size"))
    return F.least("size", F.round(remaining_words / F.col("copies")).cast("bigint"))
