"""Detect CSV record boundaries in parallel.

A record is one line, unless the line opens a quote that a later line closes and together they form a well-formed
record with all its fields. Any other unclosed quote ends at the end of its line and does not consume later lines.

A *stop* is a candidate boundary: a line that an open quote cannot continue past. Every line that opens a quote is
also a stop, so a multiline record runs from one stop to the next. A stop *fits* if it would validly close such a
record, and is a *misfit* otherwise. A fitting stop closes a record unless the previous stop just closed one, so
after a misfit the odd-numbered stops end records.

Only lines containing a quote are examined, in chunks. One summary row per chunk propagates this state across the
file, giving the first and last line of each multiline record. Lines are only ever collected per record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    when,
)

from earlybell.storage.workspace import materialize

CHUNK_LINES = 5_000

# Maximum number of line positions to broadcast. On-disk size is a poor estimate because file names compress well.
BROADCAST_LINES = 100_000

# Lines are flagged in one integer bitmap per block of 64 positions. Up to this many bitmaps are broadcast.
BROADCAST_BLOCKS = 1_000_000

SOUND = "sound"
OPEN_QUOTE = "open_quote"
SURPLUS_FIELD = "surplus_field"

# All quantifiers are possessive, so matching takes linear time regardless of field length.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+'

_LINES = "PARTITION BY file, chunk ORDER BY place"
_CHUNKS = "PARTITION BY file ORDER BY chunk"
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def strip_trailing_cr(text: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


@dataclass(frozen=True)
class CsvRecordParser:
    """Record parser for CSV files with ``width`` columns and lines terminated by ``separator``."""

    width: int
    separator: str = "\n"

    def status(self, record: Column) -> Column:
        """Classify a record as valid, having an unclosed quote, or having too many fields."""
        return (
            when(
                record.contains('"')
                & record.rlike(
                    rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
                ),
                OPEN_QUOTE,
            )
            .when(
                record.rlike(f"^(?:{_FIELD_PATTERN},){{{self.width}}}"), SURPLUS_FIELD
            )
            .otherwise(SOUND)
        )

    def spans(self, lines: DataFrame) -> DataFrame:
        """Return a materialized table with the ``file``, ``opening`` and ``closing`` line of each multiline record.

        ``lines`` has the same schema as in ``join_lines``, but ``text`` may be null for lines without a quote.
        """
        chunked = lines.selectExpr(
            "file",
            "split",
            "place",
            "text",
            f"struct(split, place DIV {CHUNK_LINES}) AS chunk",
        )
        quoted = materialize(
            self._with_stops(chunked.filter(col("text").contains('"'))).drop("text")
        )
        return materialize(
            quoted.join(self._chunks(quoted).hint("shuffle_hash"), ["file", "chunk"])
            .filter(
                "stops AND (stop_no - coalesce(misfit, IF(starts_inside, 0, 1))) % 2 = 1"
            )
            .selectExpr(
                "file",
                "coalesce(previous.line, carried) AS opening",
                "struct(split, place) AS closing",
            )
        )

    def join_lines(self, lines: DataFrame) -> DataFrame:
        """Merge each multiline record into a single row at the position of its first line.

        ``lines`` is a materialized table with ``file``, ``split`` (the split's start offset), ``place`` (the line
        position, consecutive within a split) and ``text``.
        """
        single_line_df, multiline_df = self.set_apart(
            lines, self.spans(lines), ["split", "file"]
        )
        return single_line_df.select(*multiline_df.columns).union(multiline_df)

    def set_apart(
        self, lines: DataFrame, spans: DataFrame, within: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lines outside ``spans`` with all their columns, and the merged multiline records.

        ``place`` must be unique in each group defined by the ``within`` columns. A bitmap flags the lines inside
        spans, so the other lines are neither shuffled nor copied as long as the bitmaps can be broadcast.
        """
        span_lines = materialize(
            _find_lines_in_spans(lines, spans).select(*within, "place", "opening")
        )
        block = expr("place DIV 64 AS _block")
        bit_mask = "shiftleft(1L, INT(place % 64))"
        bitmaps = materialize(
            span_lines.groupBy(block, *within).agg(
                expr(f"bit_or({bit_mask}) AS _marks")
            )
        )
        can_broadcast = bitmaps.count() <= BROADCAST_BLOCKS
        bitmaps = bitmaps.hint("broadcast" if can_broadcast else "merge")
        lines_with_bitmaps = lines.select("*", block).join(
            bitmaps, ["_block", *within], "left"
        )
        in_span = expr(f"(coalesce(_marks, 0) & {bit_mask}) != 0")
        single_line_df = lines_with_bitmaps.filter(~in_span).select(*lines.columns)

        span_lines = span_lines.hint(
            "broadcast" if span_lines.count() <= BROADCAST_LINES else "merge"
        )
        sorted_lines = sort_array(collect_list(struct("split", "place", "text")))
        multiline_df = (
            lines_with_bitmaps.filter(in_span)
            .join(span_lines, ["place", *within])
            # A task rarely holds two lines of the same record, so map-side aggregation would not help.
            .repartition("opening")
            .groupBy("opening", "file")
            .agg(array_join(sorted_lines["text"], self.separator).alias("text"))
            .select("file", "opening.split", "opening.place", "text")
        )
        return (
            single_line_df
            if can_broadcast
            else materialize(single_line_df, compression="zstd")
        ), multiline_df

    def _field(self) -> str:
        """Return the regex for a well-formed field. Unquoted fields may contain a quote, but not at either end."""
        return (
            rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,{self.separator}]*+(?<!"|"\r))'
        )

    def _with_stops(self, chunked: DataFrame) -> DataFrame:
        """Add chunk-local state to each line: the running ``stop_no``, latest ``misfit`` and ``previous`` stop.

        ``commas`` is a running count of field delimiters, parsing each line as if it started inside a quote. Adding
        an opening stop's ``lead`` gives the delimiter count of its record. Lines without a quote have no effect.
        """
        field_pattern, text = self._field(), col("text")
        open_quote_pattern = rf"^(?:{field_pattern},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
        prefixed_text = concat(lit('"'), text)
        line_stats = {
            "opens": text.rlike(open_quote_pattern),
            "stops": ~prefixed_text.rlike(open_quote_pattern),
            "closes": prefixed_text.rlike(
                rf"^{field_pattern}(?:,{field_pattern})*+\r?\z"
            ),
            "commas_outside": regexp_count(text, lit(rf"\G{field_pattern},")),
            "commas_inside": regexp_count(prefixed_text, lit(rf"\G{field_pattern},")),
        }
        window = f"OVER ({_LINES} {_SO_FAR})"
        stop = "struct(struct(split, place) AS line, IF(opens, commas_outside - commas, NULL) AS lead)"
        can_close = f"(closes AND previous.lead + commas >= {self.width - 1}) <=> true"
        return (
            chunked.withColumns(line_stats)
            .selectExpr(
                "*",
                f"count_if(stops) {window} AS stop_no",
                f"sum(commas_inside) {window} AS commas",
            )
            .selectExpr("*", f"IF(stops, {stop}, NULL) AS stop")
            .selectExpr(
                "*", f"last(stop) IGNORE NULLS OVER ({_LINES} {_BEFORE}) AS previous"
            )
            .selectExpr(
                "*",
                f"max(IF(stops AND stop_no > 1 AND NOT {can_close}, stop_no, NULL)) {window} AS misfit",
            )
        )

    def _chunks(self, quoted: DataFrame) -> DataFrame:
        """For each chunk with a stop, compute whether it ``starts_inside`` a record opened at the ``carried`` line."""
        agg_exprs = (
            "count_if(stops) AS stops",
            "max(commas) AS commas",
            "max(commas) FILTER (WHERE stops AND stop_no = 1 AND closes) AS closing_commas",
            "max(stop) AS last_stop",
            "max(misfit) AS misfit",
        )
        window = f"OVER ({_CHUNKS} {_BEFORE})"
        running_totals = (
            f"coalesce(sum({name}) {window}, 0) AS {name}_before"
            for name in ("stops", "commas")
        )
        last_stop = "IF(stops > 0, struct(last_stop.line AS line, last_stop.lead - commas_before AS lead), NULL)"
        first_can_close = f"(previous.lead + commas_before + closing_commas >= {self.width - 1}) <=> true"
        last_misfit = f"max(stops_before + coalesce(misfit, IF(stops > 0 AND NOT {first_can_close}, 1, NULL))) {window}"
        return (
            quoted.groupBy("file", "chunk")
            .agg(*map(expr, agg_exprs))
            .selectExpr("*", *running_totals)
            .selectExpr("*", f"last({last_stop}) IGNORE NULLS {window} AS previous")
            .selectExpr(
                "*",
                f"{first_can_close} AND (stops_before - {last_misfit}) % 2 = 0 AS starts_inside",
            )
            .filter("stops > 0")
            .selectExpr("file", "chunk", "starts_inside", "previous.line AS carried")
        )


def _find_lines_in_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``file``, ``split`` and ``place`` of every line inside a span, with that span's ``opening``."""
    split_bounds = lines.groupBy("file", "split").agg(
        F.min("place").alias("start"), F.max("place").alias("end")
    )
    start = "IF(split = opening.split, opening.place, start)"
    end = "IF(split = closing.split, closing.place, end)"
    cross_split_df = (
        spans.filter("opening.split < closing.split")
        .join(split_bounds, "file")
        .filter("split BETWEEN opening.split AND closing.split")
        .selectExpr(
            "file", "opening", "split", f"explode(sequence({start}, {end})) AS place"
        )
    )
    same_split_df = spans.filter("opening.split = closing.split").selectExpr(
        "file",
        "opening",
        "opening.split",
        "explode(sequence(opening.place, closing.place)) AS place",
    )
    return same_split_df.union(cross_split_df)
