"""An exact edit-distance self-join that avoids comparing all pairs within a group.

It builds on the partition filter of Li, Deng, Wang and Feng (Pass-Join, VLDB 2011): if two strings
are at most k edits apart and the shorter is split into k + 1 segments, one segment appears unchanged
in the longer, near its original position. Only strings that share such a segment are bucketed together.

A bucket can still be oversized, for example due to a common first name. Removing the shared segment
leaves the same problem on shorter strings, so oversized buckets are split recursively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from earlybell.operators.rows import union_by_name
from earlybell.operators.skew import salted_join
from earlybell.storage.workspace import materialize

# Buckets that would need more comparisons than this are split again.
BUCKET_COMPARISONS = 10_000


def find_fuzzy_matches(
    df: DataFrame, group: str, text: str, max_edits: int
) -> DataFrame:
    """Return all pairs of distinct strings within a group that are at most ``max_edits`` edits apart.

    ``df`` must be unique on (``group``, ``text``). The output columns are ``group``, ``shorter``, ``longer``
    and ``distance``. For strings of equal length, ``shorter`` is the one that sorts first.
    """
    entries = _build_initial_entries(df, group, text, max_edits)
    matches = []
    while True:
        entries = materialize(_bucket_by_segment(entries, max_edits))
        buckets = materialize(_find_candidate_buckets(entries, max_edits))
        oversized_buckets = buckets.filter("is_crowded").select("bucket")
        final_buckets = buckets.filter(~col("is_crowded")).select("bucket")
        matches.append(
            _match_within_buckets(_filter_by_buckets(entries, final_buckets), max_edits)
        )
        if oversized_buckets.isEmpty():
            return union_by_name(matches).distinct().withColumnRenamed("group", group)
        entries = _filter_by_buckets(entries, oversized_buckets)


def _build_initial_entries(
    df: DataFrame, group: str, text: str, max_edits: int
) -> DataFrame:
    """Emit each string once as the shorter side, and once per length difference (``surplus``) as the longer."""
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    role_structs = (
        struct(lit(is_longer).alias("is_longer"), lit(diff).alias("surplus"))
        for is_longer, diff in roles
    )
    return df.select(
        col(group).alias("group"),
        col(text).alias("text"),
        xxhash64(group).alias("bucket"),
        col(text).alias("rest"),
        inline(array(*role_structs)),
    )


def _shorter_length() -> Column:
    return F.length("rest") - col("surplus")


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per candidate segment, removing that segment from ``rest``."""
    part = col("part")
    shift = col("shift")
    length_diff = col("surplus")
    length = _shorter_length()
    # At least one unchanged segment has at most `part` edits before it and the remaining edits after it.
    edits_after = max_edits - part
    shifts = sequence(
        greatest(-part, length_diff - edits_after),
        least(part, length_diff + edits_after),
    )
    start, end = (
        floor(length * bound / (max_edits + 1)).cast("int") + shift
        for bound in (part, part + 1)
    )
    return (
        entries.filter(length >= 0)
        .withColumn("part", explode(sequence(lit(0), lit(max_edits))))
        .withColumn(
            "shift", explode(when(col("is_longer"), shifts).otherwise(array(lit(0))))
        )
        .filter((start >= 0) & (end <= F.length("rest")))
        .select(
            "group",
            "text",
            xxhash64(
                "bucket", length, part, substr("rest", start + 1, end - start)
            ).alias("bucket"),
            concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
            "is_longer",
            "surplus",
        )
    )


def _find_candidate_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the buckets that could contain a match, flagging those too large to compare directly."""
    text_hash = xxhash64("text")
    bucket_stats = entries.groupBy("bucket").agg(
        (count_if("is_longer").cast("double") * count_if(~col("is_longer"))).alias(
            "comparisons"
        ),
        (F.min(text_hash) != F.max(text_hash)).alias("has_two_texts"),
        F.max(_shorter_length()).alias("length"),
    )
    # Once at most `max_edits` characters remain, bucket size is bounded by the alphabet.
    is_oversized = (col("comparisons") > BUCKET_COMPARISONS) & (
        col("length") > max_edits
    )
    candidate_buckets = bucket_stats.filter(
        (col("comparisons") > 0) & col("has_two_texts")
    )
    return candidate_buckets.select("bucket", is_oversized.alias("is_crowded"))


def _filter_by_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    return salted_join(entries, buckets, ["bucket"], "left_semi", spread_by=["text"])


def _match_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the matches in each bucket. Comparing the short ``rest`` strings first prunes most pairs."""
    shorter_df = entries.filter("NOT is_longer").selectExpr(
        "bucket", "group", "text AS shorter", "rest AS shorter_rest"
    )
    longer_df = entries.filter("is_longer").selectExpr(
        "bucket", "group", "text AS longer", "rest", "surplus"
    )
    is_candidate = f"(surplus > 0 OR shorter < longer) AND levenshtein(shorter_rest, rest, {max_edits}) >= 0"
    distance_expr = (
        f"IF({is_candidate}, levenshtein(shorter, longer, {max_edits}), -1) AS distance"
    )
    pairs = shorter_df.join(longer_df, ["bucket", "group"])
    return pairs.selectExpr("group", "shorter", "longer", distance_expr).filter(
        "distance > 0"
    )
