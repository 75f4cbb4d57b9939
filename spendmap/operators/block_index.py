"""Longest-prefix matching of addresses to CIDR blocks: a range join built from equi-joins.

``address BETWEEN low AND high`` is planned as a nested loop join, and bucketing by a fixed prefix
leaves thousands of candidates per address where blocks are dense. Instead, each block's prefix
length is rounded up to a *level* (/16, /20, /24, /28 or /32), and the block covers whole *slots*
of that size. Sixteen aligned slots form a *cell*: one index row that maps each slot to the label
of its most specific block. An address falls in one cell per level, so a lookup is five hash probes
on unique keys however dense, duplicated or nested the blocks are, and the joins cannot fan out.

A cell stores labels only for the slots where a block starts or ends, and marks those slots in a
bitmask. The index has at most one cell per block, plus the 4,096 cells of the widest level, and
neighbouring blocks share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ipv4
from spendmap.functions.columns import ColumnOrName, as_column
from spendmap.operators.joins import Dimension, get_broadcast_limit, measure_bytes_by
from spendmap.session import materialize

LEVEL_STEP = 4
SLOTS_PER_CELL = 1 << LEVEL_STEP
WIDEST_LEVEL = 16
LEVELS = tuple(range(ipv4.ADDRESS_BITS, WIDEST_LEVEL - 1, -LEVEL_STEP))

# Up to this size, a single broadcast of all levels is cheaper than one job per level.
SHARED_BROADCAST_BYTES = 8 * 1024 * 1024

# Bitmask that extracts the level from a cell key.
_LEVEL_BITS = 0b111111

# A hosts-only index splits each slot into its first address, interior and last address.
_HOST_PARTS = 3


@dataclass(frozen=True)
class BlockIndex:
    """A reusable lookup index over labelled CIDR blocks.

    Addresses may be any bigint of up to 57 bits, so one index can hold multiple independent
    32-bit address spaces.
    """

    cells: Dimension
    hosts_only: bool
    level_bytes: Mapping[int, int]

    @classmethod
    def build(
        cls, blocks: DataFrame, label: ColumnOrName, hosts_only: bool = False
    ) -> BlockIndex:
        """Index ``blocks`` by their ``low_num`` and ``prefix_len``.

        Blocks are deduplicated, keeping the smallest ``label``. With ``hosts_only``, a block
        excludes its first and last address, which may then match a wider block.
        """
        distinct_blocks = blocks.groupBy("low_num", "prefix_len").agg(
            F.min(label).alias("label")
        )
        level_steps = F.ceil(F.col("prefix_len") / LEVEL_STEP).cast("int")
        blocks_with_level = distinct_blocks.select(
            "*",
            ipv4.last_address("low_num", "prefix_len").alias("high_num"),
            F.greatest(level_steps * LEVEL_STEP, F.lit(WIDEST_LEVEL)).alias("level"),
        )
        cells = materialize(_build_cells(_slot_spans(blocks_with_level, hosts_only)))
        level_bytes = measure_bytes_by(cells, _cell_level())
        is_small = sum(level_bytes.values()) < get_broadcast_limit(blocks.sparkSession)
        return cls(Dimension(cells, ["cell"], is_small), hosts_only, level_bytes)

    def attach(
        self, rows: DataFrame, address: ColumnOrName, name: str, costly: bool = False
    ) -> DataFrame:
        """Add the label for each row's numeric ``address`` as column ``name``; null if unmatched.

        Set ``costly`` if ``rows`` is expensive to recompute. It is then materialized first when
        the index is too large to broadcast, since that lookup reads it more than once.
        """
        probe_df = rows.withColumn("_address", as_column(address).cast("bigint"))
        if self.cells.is_small or rows.isStreaming:
            labelled = self._probe_in_place(probe_df)
        else:
            labelled = self._probe_distinct_addresses(
                materialize(probe_df) if costly else probe_df
            )
        return labelled.drop("_address").withColumnRenamed("_label", name)

    def levels(self) -> Iterator[tuple[int, DataFrame, str | None]]:
        """Yield each level with its cells and join hint. The hint is None for an empty level.

        Levels are sized separately, so one that exceeds the broadcast limit does not force a
        shuffle for the others.
        """
        sizes = self.level_bytes
        limit = get_broadcast_limit(self.cells.rows.sparkSession)
        hints = {
            level: "broadcast" if size < limit else "merge"
            for level, size in sizes.items()
        }
        for level in LEVELS:
            yield level, self.cells.rows.filter(_cell_level() == level), hints.get(
                level
            )

    def sql_levels(self) -> Iterator[tuple[int, DataFrame, str | None]]:
        """Yield ``levels`` with ``labels`` expanded to one entry per slot.

        A scalar subquery returns a single column, so it cannot also fetch the ``edges`` bitmask.
        """
        num_slots = SLOTS_PER_CELL * (_HOST_PARTS if self.hosts_only else 1)
        labels = F.array(
            *(_label_at("edges", "labels", F.lit(slot)) for slot in range(num_slots))
        )
        for level, cells, hint in self.levels():
            yield level, cells.select("cell", labels.alias("labels")), hint

    def as_sql(self, view_prefix: str, address: str) -> str:
        """Return a SQL expression that looks up the label of a numeric address.

        Requires ``sql_levels`` to be registered as views named ``<view_prefix>_<level>``.
        """
        lookups = (
            f"get((SELECT max(labels) FROM {view_prefix}_{level} WHERE cell = {key}), {slot})"
            for level, (key, slot) in self._places(address).items()
        )
        return f"coalesce({', '.join(lookups)})"

    def _probe_in_place(self, probe_df: DataFrame) -> DataFrame:
        """Look up labels with one join per level, broadcasting a small index to avoid a shuffle.

        For a large index, only the levels above the broadcast limit cause a shuffle. Each join's
        hash table counts towards task memory, so each gets only its level unless the index is tiny.
        """
        share_broadcast = (
            self.cells.is_small
            and sum(self.level_bytes.values()) <= SHARED_BROADCAST_BYTES
        )
        shared_levels = [(level, self.cells.rows, "broadcast") for level in LEVELS]
        label_type = self.cells.rows.schema["labels"].dataType.elementType
        joined = probe_df
        matches = [F.lit(None).cast(label_type)]
        lookup_exprs = self._places("_address")
        for level, cells, hint in shared_levels if share_broadcast else self.levels():
            if hint:
                join_key, slot = map(F.expr, lookup_exprs[level])
                cell_col, edges_col, labels_col = (
                    f"_{column}_{level}" for column in cells.columns
                )
                level_cells = cells.hint(hint).toDF(cell_col, edges_col, labels_col)
                joined = joined.join(level_cells, F.col(cell_col) == join_key, "left")
                matches.append(_label_at(edges_col, labels_col, slot))
        return joined.select(*probe_df.columns, F.coalesce(*matches).alias("_label"))

    def _probe_distinct_addresses(self, probe_df: DataFrame) -> DataFrame:
        """Look up each distinct address once with a sort-merge join.

        Skew is bounded because no cell matches more addresses than a /12 contains.
        """
        lookup_structs = [
            F.expr(f"struct({level} AS level, {key} AS cell, {slot} AS slot)")
            for level, (key, slot) in self._places("_address").items()
        ]
        labels = (
            probe_df.select("_address")
            .distinct()
            .select("_address", F.inline(F.array(*lookup_structs)))
            .join(self.cells.rows.hint("merge"), "cell")
            .withColumn("label", _label_at("edges", "labels", F.col("slot")))
            .filter(F.col("label").isNotNull())
            .groupBy("_address")
            .agg(F.max_by("label", "level").alias("_label"))
        )
        return Dimension.of(labels, "_address").attach(probe_df)

    def _places(self, address: str) -> dict[int, tuple[str, str]]:
        """Return SQL for an address's cell key and slot at each level, most specific first."""
        return {
            level: (
                _cell_key_sql(address, level),
                _slot_sql(address, level, self.hosts_only),
            )
            for level in LEVELS
        }


def _slot_spans(blocks: DataFrame, hosts_only: bool) -> DataFrame:
    """Explode each block into one row per ``cell``, with the ``span`` of slots it covers."""
    host_offset = int(hosts_only)
    cell_prefix_len = F.col("level") - LEVEL_STEP
    span_starts = F.sequence("low_num", "high_num", ipv4.block_size(cell_prefix_len))
    bounds = {
        "first_num": F.greatest("address", F.col("low_num") + host_offset),
        "last_num": F.least(
            ipv4.last_address("address", cell_prefix_len),
            F.col("high_num") - host_offset,
        ),
    }
    span = F.struct(
        "prefix_len",
        F.expr(_slot_sql("first_num", "level", hosts_only)).alias("start"),
        (F.expr(_slot_sql("last_num", "level", hosts_only)) + 1).alias("stop"),
        "label",
    )
    return (
        blocks.withColumn("address", F.explode(span_starts))
        .withColumns(bounds)
        .filter("first_num <= last_num")
        .select(
            F.expr(_cell_key_sql("address", "level")).alias("cell"), span.alias("span")
        )
    )


def _build_cells(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per ``cell``.

    The ``edges`` bitmask marks the slot at which each entry of ``labels`` starts to apply. Blocks
    are distinct and aligned, so no cell collects more than 43 spans.
    """

    def get_most_specific_label(slot: Column) -> Column:
        covering_spans = F.filter(
            "spans", lambda span: (span["start"] <= slot) & (slot < span["stop"])
        )
        return F.array_max(covering_spans)["label"]

    empty_mask = F.lit(0).cast("bigint")
    return (
        spans.groupBy("cell")
        .agg(F.collect_list("span").alias("spans"))
        .withColumn("slots", F.sort_array(F.array_union("spans.start", "spans.stop")))
        .select(
            "cell",
            F.aggregate(
                "slots", empty_mask, lambda acc, slot: acc + _bit_mask(slot)
            ).alias("edges"),
            F.transform("slots", get_most_specific_label).alias("labels"),
        )
    )


def _label_at(edges_col: str, labels_col: str, slot: Column) -> Column:
    """Return the label of the cell's last boundary at or before ``slot``; null if there is none."""
    return F.get(
        labels_col,
        F.bit_count(F.col(edges_col).bitwiseAND(_bit_mask(slot + 1) - 1)) - 1,
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def _cell_level() -> Column:
    return F.col("cell").bitwiseAND(_LEVEL_BITS)


def _cell_key_sql(address: str, level: str | int) -> str:
    """Return SQL for the address's cell key: the cell prefix followed by six bits for the level."""
    cell_bits = f"{ipv4.ADDRESS_BITS + LEVEL_STEP} - {level}"
    return f"shiftleft(shiftright({address}, {cell_bits}), 6) + {level}"


def _slot_sql(address: str, level: str | int, hosts_only: bool) -> str:
    """Return SQL for the address's slot index within its cell.

    A host range ends one address short of a slot boundary, so hosts-only indexes number a slot's
    first address, interior and last address separately.
    """
    host_bits = f"{ipv4.ADDRESS_BITS} - {level}"
    slot = f"int(shiftright({address}, {host_bits}) & {SLOTS_PER_CELL - 1})"
    if not hosts_only:
        return slot
    size = f"shiftleft(1, {host_bits})"
    part = (
        f"CASE {address} & ({size} - 1) WHEN 0 THEN 0 WHEN {size} - 1 THEN 2 ELSE 1 END"
    )
    return f"{slot} * least({size}, {_HOST_PARTS}) + {part}"
