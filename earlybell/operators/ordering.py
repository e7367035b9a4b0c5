"""Rank, running total and lag operators for groups of any size.

A window function sorts each group in a single task. These operators split a group into contiguous
ranges, process the ranges in parallel, and carry one small summary row per range across the boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from earlybell.concurrency import task_count
from earlybell.operators.skew import SkewedKeys, get_max_slice_rows
from earlybell.storage.workspace import materialize

RANGE_COLUMN = "_range"

# Ranges are hash-partitioned across tasks, which is only balanced with several ranges per task.
_RANGES_PER_CORE = 3

# Approximate number of keys sampled per range when choosing range boundaries.
_SAMPLES_PER_RANGE = 50


@dataclass(frozen=True)
class RangePartitioner:
    """Splits a DataFrame into contiguous ranges of an integer column with roughly equal row counts.

    The number of ranges scales with the cluster size, not the data size, and gaps in the values do not
    matter. The first range includes every value below the start of the second.
    """

    order: str
    starts: Sequence[int]
    counts: Mapping[str, Sequence[int]]

    @classmethod
    def of(
        cls, frame: DataFrame, order: str, counting: Sequence[str] = ()
    ) -> RangePartitioner:
        """Compute the range boundaries and exact per-range counts of true values for each flag in ``counting``."""
        agg_exprs = [
            expr("count(*) AS _rows"),
            *(expr(f"count_if({flag}) AS {flag}") for flag in counting),
        ]
        max_slice_rows = get_max_slice_rows(frame)
        totals = frame.limit(max_slice_rows + 1).agg(*agg_exprs).first()
        if totals["_rows"] <= max_slice_rows:
            return cls(order, [0], {flag: [totals[flag]] for flag in counting})

        # Range partitioning reads its input twice. Aggregate first so it rereads shuffle output, not the source.
        value_counts = frame.groupBy(order).agg(*agg_exprs)
        range_stats = sorted(
            value_counts.repartitionByRange(
                task_count(frame.sparkSession, _RANGES_PER_CORE), order
            )
            .groupBy(spark_partition_id().alias(RANGE_COLUMN))
            .agg(
                F.min(order).alias(order),
                *(F.sum(flag).alias(flag) for flag in counting),
            )
            .collect()
        )
        return cls(
            order,
            [row[order] for row in range_stats],
            {flag: [row[flag] for row in range_stats] for flag in counting},
        )

    def assign(self, frame: DataFrame, **per_range: Sequence[int]) -> DataFrame:
        """Add ``RANGE_COLUMN`` by binary search, plus one column per ``per_range`` list, indexed by range ID."""
        strides = _int_array_literal(_binary_search_strides(len(self.starts)))
        step_expr = f"IF(get({_int_array_literal(self.starts)}, INT(found + step)) <= {self.order}, found + step, found)"
        ranged_df = frame.selectExpr(
            "*",
            f"INT(aggregate({strides}, 0L, (found, step) -> {step_expr})) AS {RANGE_COLUMN}",
        )
        lookup_exprs = (
            f"{_int_array_literal(values)}[{RANGE_COLUMN}] AS {name}"
            for name, values in per_range.items()
        )
        return ranged_df.selectExpr("*", *lookup_exprs)


def _int_array_literal(values: Sequence[int]) -> str:
    """Return SQL for an array that is a single literal in the query plan, regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def _binary_search_strides(size: int) -> list[int]:
    """Return the descending power-of-two strides for a binary search over ``size`` values."""
    return [2**power for power in reversed(range(size.bit_length()))]


def over(groups: Sequence[str], order: str) -> str:
    """Build a plain SQL ``OVER`` clause. Use only for groups known to be small."""
    partition = f"PARTITION BY {', '.join(groups)} " if groups else ""
    return f"OVER ({partition}ORDER BY {order})"


def exclusive_running_sum(amount: str, groups: Sequence[str], order: str) -> Column:
    """Sum ``amount`` over the preceding rows of a small group. ``order`` must be unique within the group."""
    return expr(f"sum({amount}) {over(groups, order)} - {amount}")


def with_rank(
    frame: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based rank within each group by ``order``, which must have no ties.

    Rows are sorted into equal-sized ranges regardless of group boundaries. If ``groups`` is empty, the whole
    DataFrame is ranked. Group columns must not be null.
    """
    sorted_df = frame.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    return with_presorted_row_number(sorted_df, groups, spark_partition_id(), name)


def sort_and_rank(table: DataFrame, key: Column, name: str) -> DataFrame:
    """Rank a materialized table from 1 by descending ``key``, leaving rows and partitions in that order.

    Only the keys are read to count the rows in each range. The rows are then shuffled and sorted once, ready
    to be written. A row's range depends only on its key, so ranks are deterministic across task retries. Keys
    must be unique and non-null, though their struct fields may be null.
    """
    keyed_df = table.withColumn("_key", key)
    rows = table.count()
    num_ranges = max(
        min(
            task_count(table.sparkSession), math.ceil(rows / get_max_slice_rows(table))
        ),
        1,
    )
    ranged_df = _with_descending_range_id(keyed_df, rows, num_ranges)
    range_sizes = (
        dict(ranged_df.groupBy(RANGE_COLUMN).count().collect())
        if num_ranges > 1
        else {}
    )
    offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(num_ranges - 1)),
            initial=0,
        )
    )
    rank_expr = f"{_int_array_literal(offsets)}[{RANGE_COLUMN}] + row_number() {over([RANGE_COLUMN], '_key DESC')}"
    return (
        ranged_df.repartitionById(num_ranges, RANGE_COLUMN)
        .withColumn(name, expr(rank_expr))
        .drop("_key", RANGE_COLUMN)
    )


def _with_descending_range_id(
    keyed_df: DataFrame, rows: int, num_ranges: int
) -> DataFrame:
    """Add ``RANGE_COLUMN``: the number of sampled boundaries greater than or equal to the row's ``_key``."""
    ranged_df = keyed_df.withColumn(RANGE_COLUMN, lit(0))
    if num_ranges == 1:
        return ranged_df
    sample_df = keyed_df.select("_key").sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / rows), seed=0
    )
    quantiles_expr = f"transform(sequence(1L, {num_ranges - 1}), cut -> get(keys, INT(cut * size(keys) DIV {num_ranges})))"
    sorted_keys_df = sample_df.selectExpr(
        "sort_array(collect_list(_key), false) AS keys"
    )
    [boundaries_json] = sorted_keys_df.selectExpr(f"to_json({quantiles_expr})").first()
    boundaries = from_json(
        lit(boundaries_json), ArrayType(keyed_df.schema["_key"].dataType)
    )

    # Unroll the binary search into projections: Spark compiles these but interprets higher-order array functions.
    range_id = col(RANGE_COLUMN)
    for stride in _binary_search_strides(num_ranges - 1):
        should_advance = get(boundaries, range_id + (stride - 1)) >= col("_key")
        ranged_df = ranged_df.withColumn(
            RANGE_COLUMN, range_id + when(should_advance, stride).otherwise(0)
        )
    return ranged_df


def with_presorted_row_number(
    frame: DataFrame, groups: Sequence[str], run_id: Column, name: str
) -> DataFrame:
    """Add row numbers to data already sorted into consecutive runs, each read by a single task.

    Rows are materialized with their position in the task, so numbering is stable even if an executor is lost.
    A row's number is its position in its run plus its group's row count in all runs with a lower ``run_id``.
    """
    indexed_df = materialize(
        frame.withColumns({"_run": run_id, "_place": monotonically_increasing_id()})
    )
    run_keys = [*groups, "_run"]
    offsets_df = (
        indexed_df.groupBy(*run_keys)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_start"))
        .select(
            *run_keys,
            (exclusive_running_sum("_rows", groups, "_run") + 1 - col("_start")).alias(
                "_shift"
            ),
        )
    )
    if not groups:
        # This has only one row per run. Once its size is known, Spark broadcasts it and avoids a shuffle.
        offsets_df = materialize(offsets_df)
    row_number = col("_place") + col("_shift")
    return indexed_df.join(offsets_df, run_keys, "left").select(
        *frame.columns, row_number.alias(name)
    )


def with_running_total(
    frame: DataFrame, groups: Sequence[str], order: str, amount: Column, name: str
) -> DataFrame:
    """Add a running total of ``amount`` within each group, including the current row.

    ``order`` must be an integer column that is unique within a group.
    """
    range_keys = [*groups, RANGE_COLUMN]
    ranged_df = (
        RangePartitioner.of(frame, order).assign(frame).withColumn("_amount", amount)
    )
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *range_keys,
            exclusive_running_sum("_amount", groups, RANGE_COLUMN).alias("_carried"),
        )
    )
    total_expr = f"_carried + sum(_amount) {over(range_keys, order)} AS {name}"
    return (
        ranged_df.repartition(*range_keys)
        .join(offsets_df, range_keys, "left")
        .selectExpr(*frame.columns, total_expr)
    )


def with_previous_row(
    frame: DataFrame, groups: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add the previous row in each group as a struct, or null for the group's first row.

    ``order`` must be an integer column that is unique within a group.
    """
    row_struct = f"struct({', '.join(frame.columns)})"
    skewed_keys = SkewedKeys.of(frame, groups)
    unskewed_df = frame.filter(~skewed_keys.holds_row()).selectExpr(
        "*", f"lag({row_struct}) {over(groups, order)} AS {name}"
    )
    if not skewed_keys:
        return unskewed_df

    range_keys = [*groups, RANGE_COLUMN]
    skewed_df = frame.filter(skewed_keys.holds_row())
    ranged_df = RangePartitioner.of(skewed_df, order).assign(skewed_df)
    boundary_rows_df = (
        ranged_df.groupBy(*range_keys)
        .agg(expr(f"max_by({row_struct}, {order}) AS _last"))
        .selectExpr(*range_keys, f"lag(_last) {over(groups, RANGE_COLUMN)} AS _carried")
    )
    lag_expr = (
        f"coalesce(lag({row_struct}) {over(range_keys, order)}, _carried) AS {name}"
    )
    return unskewed_df.union(
        ranged_df.join(boundary_rows_df, range_keys, "left").selectExpr(
            *frame.columns, lag_expr
        )
    )
