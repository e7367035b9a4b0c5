"""Detect skewed keys and distribute their rows across tasks.

A shared login or the online campus can account for a third of a table. Sums and counts handle this through
partial aggregation before the shuffle, but list aggregations, windows and joins do not, and adaptive query
execution cannot split a skewed join whose other side is an aggregate. Treating a key as skewed only affects
partitioning: no rows are dropped, and results are the same whichever keys are selected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.earlybell.sliceRows"
DEFAULT_SLICE_ROWS = 10_000

# Only the top N keys by row count are split, which bounds the data collected or broadcast. Any other
# key is left unsplit and accounts for less than 1/N of the rows.
MAX_LISTED_KEYS = 2_000
MAX_MARKED_KEYS = 20_000

MAX_JOIN_SLICES = 2_048

MIDDLE_COLUMN = "_middle"

# Key sizes are estimated from about this many sampled rows per slice. The probability of missing
# a key of twice the slice size is then below 1e-14.
_SAMPLES_PER_SLICE = 100

_SMALLEST_ORDER = -(2**63)
_LARGEST_ORDER = 2**63 - 1


def get_max_slice_rows(df: DataFrame) -> int:
    """Return the configured row count above which a group is worth splitting."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _sample_for_skew(df: DataFrame, rows: int | None = None) -> tuple[DataFrame, int]:
    """Return a random sample for skew detection and the number of sampled rows that represent one slice."""
    rows = rows or get_max_slice_rows(df)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows)
    return df.sample(samples_per_slice / rows, seed=0), samples_per_slice


@dataclass(frozen=True)
class SkewedKeys:
    """The values of ``keys`` whose row count exceeds the slice size."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    slices: int
    too_many_to_list: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], rows: int | None = None
    ) -> SkewedKeys:
        """Estimate the skewed keys with one scan of the key columns. ``df`` should be cheap to read.

        ``rows`` is the slice size and defaults to the session setting.
        """
        sample_df, samples_per_slice = _sample_for_skew(df, rows)
        top_keys = (
            sample_df.groupBy(xxhash64(*keys).alias("hash"))
            .agg(count("*").alias("probes"))
            .filter(col("probes") > samples_per_slice)
            .orderBy(desc("probes"), "hash")
            .limit(MAX_LISTED_KEYS + 1)
            .collect()
        )
        return cls(
            keys=tuple(keys),
            hashes=tuple(key.hash for key in top_keys[:MAX_LISTED_KEYS]),
            slices=math.ceil(top_keys[0].probes / samples_per_slice) if top_keys else 1,
            too_many_to_list=len(top_keys) > MAX_LISTED_KEYS,
        )

    def __bool__(self) -> bool:
        return self.slices > 1

    def holds_row(self) -> Column:
        """Whether a row's key is heavy. If there are too many to list, every key is treated so."""
        if self.too_many_to_list or not self:
            return lit(self.too_many_to_list)
        return xxhash64(*self.keys).isin(*self.hashes)

    def salt(self, salt_source: Column) -> Column:
        """Return a row's salt: the integer ``salt_source`` modulo the slice count for skewed keys, otherwise 0."""
        return (
            when(self.holds_row(), pmod(salt_source, lit(self.slices)))
            .otherwise(0)
            .cast("int")
        )

    def every_salt(self) -> Column:
        """Return a generator column that replicates a row once for each salt value of its key."""
        max_salt = when(self.holds_row(), self.slices - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))

    def for_join(self) -> SkewedKeys:
        """Return a copy with coarser salting to limit replication of the other side of a join.

        A join streams its rows, so its slices must be balanced but need not fit in memory.
        """
        return replace(
            self, slices=min(self.slices, MAX_JOIN_SLICES), too_many_to_list=False
        )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` (many rows per key) to ``lookup_df`` (few rows per key), salting the skewed keys.

    ``how`` is inner, left, left_semi or left_anti. The ``spread_by`` columns distinguish rows within a key;
    their hash determines the salt, so it is deterministic across task retries. If ``rows`` is expensive
    to compute, pass a cheaper DataFrame with the same skewed keys as ``sized_like``.
    """
    skewed_keys = SkewedKeys.of(
        rows if sized_like is None else sized_like, keys
    ).for_join()
    if not skewed_keys:
        return rows.join(lookup_df, list(keys), how)
    salted_df = rows.withColumn("_salt", skewed_keys.salt(xxhash64(*spread_by)))
    return salted_df.join(
        lookup_df.withColumn("_salt", skewed_keys.every_salt()), [*keys, "_salt"], how
    ).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without sending a whole group to one task.

    ``rows`` is read more than once, and its keys must not be null.
    """
    return salted_join(
        rows, rows.groupBy(*keys).agg(*agg_exprs), keys, "left", spread_by=spread_by
    )


def mark_middle_rows(
    rows: DataFrame, keys: Sequence[str], order: str, head: int, tail: int
) -> DataFrame:
    """Mark rows of skewed keys that are guaranteed not to be among their key's first ``head`` or last ``tail``.

    ``MIDDLE_COLUMN`` holds the integer ``order`` value for marked rows and null for all others.
    Grouping by the keys and ``MIDDLE_COLUMN`` therefore keeps each key's head and tail together and distributes
    the rest, which is all but a few thousand rows regardless of the key's size. ``rows`` is read twice.

    The bounds are sampled but always safe: a key's sampled rows are hashed into ``head`` buckets, and a row
    that comes after the minimum of every bucket has at least ``head`` rows before it.
    """

    def build_bucket_bounds(agg_func: str, num_buckets: int, default: int) -> list[str]:
        return [
            f"{agg_func}(IF(pmod(hash({order}), {num_buckets}) = {i}, {order}, {default}L))"
            for i in range(num_buckets)
        ]

    min_exprs = build_bucket_bounds("min", head, _LARGEST_ORDER)
    max_exprs = build_bucket_bounds("max", tail, _SMALLEST_ORDER)
    sample_df, samples_per_slice = _sample_for_skew(rows)
    bounds_df = (
        sample_df.groupBy(*(expr(f"{key} AS _{key}") for key in keys))
        .agg(
            expr("count(*) AS _probes"),
            expr(f"array_max(array({', '.join(min_exprs)})) AS _after"),
            expr(f"array_min(array({', '.join(max_exprs)})) AS _before"),
        )
        .filter(f"_after < _before AND _probes > {samples_per_slice // 4}")
        .orderBy("_probes", ascending=False)
        .limit(MAX_MARKED_KEYS)
    )
    middle_expr = (
        f"IF({order} > _after AND {order} < _before, {order}, NULL) AS {MIDDLE_COLUMN}"
    )
    join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return rows.join(broadcast(bounds_df), join_condition, "left").selectExpr(
        *rows.columns, middle_expr
    )
