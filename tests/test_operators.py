"""Check the skew-resistant operators against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from earlybell.operators import components, near_matches, ordering, skew
from earlybell.operators.components import find_connected_components
from earlybell.operators.ordering import (
    RANGE_COLUMN,
    RangePartitioner,
    sort_and_rank,
    with_previous_row,
    with_rank,
    with_running_total,
)
from earlybell.operators.rows import aggregate_latest_by_key, get_latest_records
from earlybell.operators.skew import (
    MIDDLE_COLUMN,
    SkewedKeys,
    mark_middle_rows,
    salted_join,
)
from earlybell.quality import roster
from tests.support import assert_same_rows, run_reference_query, frame, collect_dicts


@pytest.fixture(params=[2000, 1], ids=["heavy keys listed", "too many to list"])
def lopsided(request, spark, small_slices, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", request.param)
    monkeypatch.setattr(skew, "MAX_MARKED_KEYS", request.param)
    rng = random.Random(0)
    keys = ["hot"] * 300 + ["warm"] * 60 + [f"cold{i % 40}" for i in range(140)]
    lines = rng.sample(range(-(10**6), 10**7), len(keys))
    rows = [(key, line, rng.choice([None, 1, 2, 3])) for key, line in zip(keys, lines)]
    return frame(spark, rows, "key string, line bigint, amount int").repartition(
        5, "line"
    )


def test_salting_splits_skewed_key_into_small_buckets(lopsided):
    skewed_keys = SkewedKeys.of(lopsided, ["key"])
    bucket_sizes = Counter(
        lopsided.select("key", skewed_keys.salt(xxhash64("line"))).collect()
    )
    assert skewed_keys.slices == 15 and max(bucket_sizes.values()) < 40


def test_mark_middle_rows_preserves_rows_and_leaves_head_and_tail_unmarked(lopsided):
    marked_df = mark_middle_rows(lopsided, ["key"], "line", head=11, tail=3)
    assert_same_rows(marked_df.drop(MIDDLE_COLUMN), collect_dicts(lopsided))
    markers = marked_df.orderBy("line").toPandas().groupby("key")[MIDDLE_COLUMN]
    assert (
        markers.head(11).isna().all()
        and markers.tail(3).isna().all()
        and markers.count()["hot"] > 200
    )


def test_get_latest_records_matches_aggregate_and_deduplicates_before_shuffle(
    lopsided, capsys
):
    records_df = lopsided.union(lopsided).withColumn("key", expr("nullif(key, 'warm')"))
    latest_df = get_latest_records(records_df, ["key"], order="line")
    assert_same_rows(
        latest_df,
        collect_dicts(aggregate_latest_by_key(records_df, ["key"], order="line")),
    )
    latest_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("ranges", [2, 8, 9, 25])
def test_range_lookup_avoids_higher_order_functions(
    spark, small_slices, monkeypatch, capsys, ranges
):
    monkeypatch.setattr(ordering, "task_count", lambda spark: ranges)
    ranked_df = sort_and_rank(spark.range(500), struct("id"), "rank")
    assert ranked_df.collect() == [(500 - rank, rank) for rank in range(1, 501)]
    assert (
        ranked_df.select(spark_partition_id(), "rank").toPandas().iloc[:, 0].nunique()
        == ranges
    )
    ranked_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize("huge_key", ["-1", "NULL"])
def test_mark_middle_rows_limits_group_size_for_skewed_key(spark, huge_key):
    df = spark.range(2_000_000).selectExpr(
        f"IF(id % 3 = 0, {huge_key}, id % 100000) AS key", "id * 1000 - 7 AS line"
    )
    group_sizes_df = (
        mark_middle_rows(df, ["key"], "line", head=11, tail=3)
        .groupBy("key", MIDDLE_COLUMN)
        .count()
    )
    assert 14 <= group_sizes_df.agg(F.max("count")).first()[0] < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = frame(
        spark,
        [("hot", 1), ("hot", 2), ("cold1", 3), ("absent", 4), (None, 5)],
        "key string, extra int",
    )
    joined_df = salted_join(lopsided, lookup_df, ["key"], how, spread_by=["line"])
    assert_same_rows(joined_df, collect_dicts(lopsided.join(lookup_df, "key", how)))


def test_range_partitions_are_balanced_with_exact_counts_for_sparse_keys(
    spark, small_slices
):
    rng = random.Random(4)
    lines = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(2**60, 2**60 + 3000),
            *(rng.getrandbits(62) for _ in range(3000)),
        }
    )
    df = frame(
        spark, [(line, line % 3 == 0) for line in lines], "line bigint, flag boolean"
    )
    partitioner = RangePartitioner.of(df, "line", counting=["flag"])
    assigned_pdf = (
        partitioner.assign(df, start=partitioner.starts).orderBy("line").toPandas()
    )
    partitions = assigned_pdf.groupby(RANGE_COLUMN)
    assert (
        assigned_pdf[RANGE_COLUMN].is_monotonic_increasing
        and partitions.size().max() < len(lines) / 6
    )
    assert (
        partitions.line.min().tolist()
        == partitions.start.first().tolist()
        == partitioner.starts
    )
    assert partitions.flag.sum().tolist() == partitioner.counts["flag"]


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_with_rank_matches_row_number(lopsided, many_partitions, groups):
    order = [desc("amount"), "line"]
    expected_df = lopsided.withColumn(
        "rank", row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    assert_same_rows(
        with_rank(lopsided, groups, order, "rank"), collect_dicts(expected_df)
    )


def test_sort_and_rank_returns_ordered_balanced_partitions_with_one_sort(
    spark, small_slices, capsys
):
    rng = random.Random(5)
    scores = [None, float("nan"), float("inf"), -0.0, 0.0, 0.1 + 0.2, *[90.0] * 4]
    rows = [
        (rng.choice(scores), line)
        for line in rng.sample(range(2**62, 2**62 + 10**6), 2000)
    ]
    df = frame(spark, rows, "score double, line bigint")
    ranked_df = sort_and_rank(df, struct("score", bitwise_not("line")), "rank")
    ranked_df.explain()
    assert re.findall(r"\b(Exchange|Sort)\b", capsys.readouterr().out) == [
        "Sort",
        "Exchange",
    ]

    actual = ranked_df.select(
        "rank", "line", spark_partition_id().alias("task")
    ).collect()
    expected = [row.line for row in df.orderBy(desc("score"), "line").collect()]
    assert [(row.rank, row.line) for row in actual] == list(
        enumerate(expected, start=1)
    )
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2.5


@pytest.mark.parametrize("size", [0, 1, 20, 21])
def test_sort_and_rank_at_partition_size_boundaries(spark, small_slices, size):
    ranked_df = sort_and_rank(spark.range(size), col("id"), "rank")
    assert ranked_df.collect() == [(size - rank, rank) for rank in range(1, size + 1)]


def test_running_total_and_previous_row_match_window_functions(lopsided):
    window = Window.partitionBy("key").orderBy("line")
    amount = coalesce("amount", lit(0))
    totals_df = with_running_total(lopsided, ["key"], "line", amount, "total")
    assert_same_rows(
        totals_df,
        collect_dicts(lopsided.withColumn("total", F.sum(amount).over(window))),
    )
    lagged_df = with_previous_row(lopsided, ["key"], "line", "previous")
    assert_same_rows(
        lagged_df,
        collect_dicts(lopsided.withColumn("previous", lag(struct("*")).over(window))),
    )


def edit_distance(left, right):
    prev_row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for right_char, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (left_char != right_char), up + 1, row[-1] + 1))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(("max_edits", "comparisons"), [(2, 10_000), (2, 30), (1, 10)])
def test_fuzzy_matches_equal_all_pairs_comparison(
    spark, monkeypatch, max_edits, comparisons
):
    monkeypatch.setattr(near_matches, "BUCKET_COMPARISONS", comparisons)
    rng = random.Random(2)
    rows = {
        (
            rng.choice("xy"),
            rng.choice(["", "student "])
            + "".join(rng.choices("aب🎉", k=rng.randint(0, 7))),
        )
        for _ in range(500)
    }
    pairs = combinations(sorted(rows, key=lambda row: (len(row[1]), row[1])), 2)
    expected = [
        {"phone": group, "shorter": shorter, "longer": longer, "distance": distance}
        for (group, shorter), (other_group, longer) in pairs
        if group == other_group
        and (distance := edit_distance(shorter, longer)) <= max_edits
    ]
    matches_df = near_matches.find_fuzzy_matches(
        frame(spark, rows, "phone string, name string"), "phone", "name", max_edits
    )
    assert_same_rows(matches_df, expected)


def test_same_name_students_are_paired_across_tiles(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(roster, "TILE_STUDENTS", 1)
    assert_same_rows(
        roster.duplicate_enrolments(spark, odd_dir),
        run_reference_query("duplicate_enrolments", odd_dir),
    )


@pytest.mark.parametrize("batch_links", [30, components.BATCH_LINKS])
def test_connected_components_of_chain_star_and_ring(
    spark, small_slices, many_partitions, monkeypatch, batch_links
):
    monkeypatch.setattr(components, "BATCH_LINKS", batch_links)
    nodes = [f"n{i:03d}" for i in random.Random(3).sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), *pairwise(ring * 2)]
    expected = [
        {"node": node, "root": min(component)}
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        find_connected_components(frame(spark, edges, "one string, other string")),
        expected,
    )
