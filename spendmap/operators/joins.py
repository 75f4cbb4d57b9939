"""Many-to-one joins that handle large dimension tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spendmap.session import materialize

BROADCAST_LIMIT_SETTING = "spark.spendmap.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Hot keys skip the shuffle; any other key has at most about 1/MAX_HOT_KEYS of the rows.
# Sampling only affects which join strategy a row uses, never the join result.
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01

_WORD_BYTES = 8

JoinType = Literal["inner", "left"]


@dataclass(frozen=True)
class Dimension:
    """A dimension table with unique join keys and a flag for whether it can be broadcast."""

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Dimension:
        """Materialize ``rows`` as a dimension and check its size against the broadcast limit."""
        rows = materialize(rows)
        return cls(rows, keys, fits_broadcast(rows))

    def keyed_by(self, *keys: str) -> Dimension:
        """Return this dimension with different join keys, which must also be unique."""
        return Dimension(self.rows, keys, self.is_small)

    def renamed(self, **new_names: str) -> Dimension:
        """Return this dimension with columns and keys renamed, for joining in another role."""
        keys = [new_names.get(key, key) for key in self.keys]
        return Dimension(self.rows.withColumnsRenamed(new_names), keys, self.is_small)

    def attach(
        self, facts: DataFrame, how: JoinType = "left", costly: bool = False
    ) -> DataFrame:
        """Join this dimension to ``facts``, whose join keys must have the same names and types.

        A small dimension is broadcast. For a large one, only the hot-key rows are broadcast and
        the remaining facts use a sort-merge join. This scans the facts three times, so set
        ``costly`` to materialize them first if they take more than a scan to compute. A stream
        cannot be sampled for hot keys and is shuffled in full; join per micro-batch to avoid that.
        """
        keys = list(self.keys)
        if self.is_small:
            return facts.join(F.broadcast(self.rows), keys, how)
        if facts.isStreaming:
            return facts.join(self.rows.hint("merge"), keys, how)

        facts = materialize(facts) if costly else facts
        key_hash = F.xxhash64(*keys)
        hot_keys = F.broadcast(_find_hot_keys(facts, key_hash))

        def join_hot_keys(rows: DataFrame, join_type: str) -> DataFrame:
            return rows.join(hot_keys, key_hash == F.col("_hot_hash"), join_type)

        broadcast_joined = join_hot_keys(facts, "semi").join(
            F.broadcast(join_hot_keys(self.rows, "semi")), keys, how
        )
        merge_joined = join_hot_keys(facts, "anti").join(
            self.rows.hint("merge"), keys, how
        )
        return broadcast_joined.unionByName(merge_joined)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the size of ``rows`` is below the broadcast limit.

    Spark's own estimates are unreliable after an explode, so this counts the actual bytes.
    """
    return (rows.agg(_total_size(rows)).collect()[0][0] or 0) < get_broadcast_limit(
        rows.sparkSession
    )


def measure_bytes_by(rows: DataFrame, group_col: Column) -> dict[object, int]:
    """Return the size of ``rows`` in bytes per value of the low-cardinality ``group_col``."""
    return dict(rows.groupBy(group_col).agg(_total_size(rows)).collect())


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the size in bytes at or above which a table is not broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _total_size(rows: DataFrame) -> Column:
    return F.sum(_size(F.struct(*rows.columns), rows.schema))


def _size(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_size(value[field.name], field.dataType) for field in kind),
            F.lit(_WORD_BYTES),
        )
    if isinstance(kind, StringType | BinaryType):
        return (
            F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + 2 * _WORD_BYTES
        )
    if isinstance(kind, ArrayType):
        header_bytes = F.lit(3 * _WORD_BYTES).cast("bigint")
        array_bytes = F.aggregate(
            value, header_bytes, lambda acc, item: acc + _item_size(item, kind)
        )
        return F.coalesce(array_bytes, F.lit(_WORD_BYTES))
    if isinstance(kind, MapType):
        raise TypeError(f"Cannot measure a column of type {kind.simpleString()}.")
    return F.lit(_WORD_BYTES)


def _item_size(item: Column, kind: ArrayType) -> Column:
    return F.when(item.isNull(), _WORD_BYTES).otherwise(_size(item, kind.elementType))


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Find hot key hashes by sampling, materialized so both join branches use the same set."""
    counts = (
        facts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_hot_hash"))
        .count()
    )
    return materialize(
        counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count")
    )
