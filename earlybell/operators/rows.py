"""Helpers for deduplicating by key, exploding columns into rows, and building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def aggregate_latest_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, order: str = "line_no"
) -> DataFrame:
    """Return the record with the highest ``order`` per key, preserving nulls, plus any ``agg_exprs``.

    Partial aggregation runs before the shuffle, so skewed keys add no cost, and columns unused downstream
    are pruned from the scan. Records with the same key and ``order`` must be exact duplicates.
    """
    latest_exprs = (
        expr(f"max_by({name}, {order}) AS {name}")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_exprs, *agg_exprs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Deduplicate like ``aggregate_latest_by_key``, but faster with many string columns and few duplicate keys.

    Each task shuffles only its latest record per key, as a whole row rather than one aggregate per column.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(order)))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def explode_non_null(
    df: DataFrame, candidates: Iterable[Column], name: str
) -> DataFrame:
    """Explode each row into one row per non-null value in ``candidates``, stored in column ``name``."""
    return df.withColumn(name, explode(array(*candidates))).filter(isnotnull(name))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from plan literals. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(StructType.fromDDL(schema))))
    )
