"""Allowing and blocking pages by their address, against rule lists of any length and with built-in functions only.

"Is a subdomain of" and "starts with" cannot be joined on. So each address is expanded into the host
suffixes and path prefixes that a rule could name, and these meet the rules in an equi-join on four bytes of
their SHA-256. Only the few hits are then confirmed against the full digests and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnotnull,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from earlybell.llm.columns import (
    ascii_lower,
    let,
    unused_column_name,
    with_struct_fields,
)
from earlybell.llm.joins import join_lookup
from earlybell.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

PREFIX_BYTES = 4

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to every row of (``page_id``, ``url``).

    ``rules`` has a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict``, allow or
    block. A rule fits its host and all subdomains if the page's path starts with its own. The longest rule
    wins; among equally long or repeated rules block does, and then the longer host. Where none fits,
    ``rule`` is null and the verdict is ``default``.

    A url that is null or lacks ``://`` has an empty host and path, which no rule fits. Rules without a host
    or a verdict are ignored, a null path is empty, and a malformed rule is an error. Null and repeated
    page ids are carried along, columns named like the four new ones are replaced, and an empty table stays
    empty. A very long url is expanded no further than the longest rule. All columns of ``pages`` pass through
    one join, so leave out large ones that are not needed.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    host = ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    located = pages.withColumns({"host": host, "path": path})
    # With the id in it, this key spreads the pages of a common host or address over all tasks.
    page = struct(col("page_id").cast("long").alias("id"), "host", "path")

    name = unused_column_name(located)
    winners = _select_highest_precedence_rules(
        located.select(page.alias("page")), _build_rule_digests(rules), prefix_bytes
    )
    judged = located.join(
        winners.select(struct("*").alias(name)), page == col(name)["page"], "left"
    )
    winner = col(name)["winner"]
    verdict = (
        when(winner["blocks"], BLOCK).when(~winner["blocks"], ALLOW).otherwise(default)
    )
    return with_struct_fields(
        judged, struct(winner["rule"].alias("rule"), verdict.alias("verdict"))
    ).drop(name)


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _build_rule_digests(rules: DataFrame) -> DataFrame:
    """One fixed-width row per distinct rule: its digest, its shape and whether it blocks."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    sound = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    malformed = raise_error(
        concat_ws(" ", lit("malformed URL rule:"), "verdict", "host", "path")
    )
    return materialize(
        rules.filter((col("host") != "") & isnotnull("verdict"))
        .groupBy(
            _digest(host, path).alias("digest"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(
            F.max(when(sound, col("verdict") == BLOCK).otherwise(malformed)).alias(
                "blocks"
            )
        )
    )


def _build_url_expressions(pages: DataFrame, digests: DataFrame) -> DataFrame:
    """Each page's host suffixes and path prefixes, of only those lengths that some rule has."""
    label_counts, path_lengths = (
        lit(sorted(lengths)).cast("array<int>")
        for lengths in digests.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()
    )

    def suffixes(labels: Column) -> Column:
        counts = F.filter(label_counts, lambda count: count <= size(labels))
        return transform(
            counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    path = col("page.path")
    lengths = F.filter(path_lengths, lambda length: length <= F.length(path))
    by_host = pages.withColumn(
        "host", explode(let(split("page.host", r"\."), suffixes))
    )
    return by_host.withColumn(
        "path", explode(transform(lengths, lambda length: left(path, length)))
    )


def _select_highest_precedence_rules(
    pages: DataFrame, digests: DataFrame, prefix_bytes: int
) -> DataFrame:
    own_digest = _digest(col("host"), col("path"))
    expressions = _build_url_expressions(pages, digests).withColumn(
        "prefix", substring(own_digest, 1, prefix_bytes)
    )
    listed = digests.select(
        substring("digest", 1, prefix_bytes).alias("prefix"), "digest", "blocks"
    )
    hits = join_lookup(expressions, listed, "prefix", "inner", spread_by="page")
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule).alias("length"),
        "blocks",
        F.length("host").alias("depth"),
        rule.alias("rule"),
    )
    return (
        hits.filter(startswith("digest", own_digest))
        .groupBy("page")
        .agg(F.max(precedence).alias("winner"))
    )
