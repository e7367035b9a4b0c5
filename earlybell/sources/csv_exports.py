"""Read the three exports from CSV files.

Regardless of size, each file is read once, line by line and in parallel, into a staging table.
``csv_records`` detects record boundaries, and Spark's ``from_csv`` unquotes the fields.
"""

from __future__ import annotations

import codecs
import csv
import logging
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    expr,
    from_csv,
    get,
    lit,
    shiftright,
    size,
    when,
)

from earlybell.functions.csv_text import QUOTE_ESCAPE_OPTIONS
from earlybell.sources.csv_records import (
    OPEN_QUOTE,
    SOUND,
    SURPLUS_FIELD,
    CsvRecordParser,
    strip_trailing_cr,
)
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    HEADER_ALIASES,
    InvalidExport,
)
from earlybell.storage import files
from earlybell.storage.workspace import materialize

logger = logging.getLogger(__name__)

# The header must end within this many bytes of the start of a file.
HEADER_BYTES = 1 << 16

# Bin size for the range join from line positions to splits. A line is compared only with splits overlapping its block.
_POSITIONS_PER_BLOCK = 1 << 20

# File paths are longer than most lines, so staged rows store a hash of the path instead.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"

_STATUSES = (SOUND, OPEN_QUOTE, SURPLUS_FIELD)


class CsvExport:
    """Reader for one export: a single file or a directory of part files with the same header.

    An empty file yields no records; a missing file raises an error. Malformed records are kept with
    their readable fields, counted in ``damage`` and reported in the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        aliases: Mapping[str, str] = HEADER_ALIASES,
    ) -> None:
        self._path = f"{folder}/{EXPORT_FILE_NAMES[table]}"
        header_line, separator = _read_header(spark, self._path)
        self.header = next(csv.reader([header_line.decode(errors="replace")]))
        self._rule = CsvRecordParser(max(len(self.header), 1), separator)
        self._places = {
            name: self._place_of(name, aliases.get(name))
            for name in ("line_no", *EXPORT_COLUMNS[table])
        }

        lines = spark.read.text(self._path, lineSep=separator).selectExpr(
            f"{_FILE_ID_EXPR} AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS text",
        )
        listing = spark.read.format("binaryFile").load(self._path)
        self._paths = listing.groupBy(expr(f"{_FILE_ID_EXPR} AS file")).agg(
            F.min("_metadata.file_path").alias("path")
        )
        stage_rows = _make_staging_fn(self._rule, header_line)
        self._staged = stage_rows(lines)
        self._splits = self._sum_up_splits()
        if self.damage[OPEN_QUOTE]:
            spans = self._rule.spans(
                self._staged.selectExpr(
                    "file", "split", "place", "irregular_text AS text"
                )
            )
            if not spans.isEmpty():
                single_line_df, multiline_df = self._rule.set_apart(self._staged, spans)
                self._staged = single_line_df.unionByName(stage_rows(multiline_df))
                self._splits = self._sum_up_splits()
        if any(self.damage.values()):
            logger.warning(
                "Damaged records in %s: %s", EXPORT_FILE_NAMES[table], self.damage
            )

    @property
    def damage(self) -> dict[str, int]:
        """Malformed record counts by status."""
        return {
            status: sum(split[status] for split in self._splits)
            for status in (OPEN_QUOTE, SURPLUS_FIELD)
        }

    @cached_property
    def records(self) -> DataFrame:
        """Records with ``line_no``, ``file``, raw ``text`` and ``status``. Access fields with ``cell`` or ``cells``.

        If the export has no ``line_no`` column, non-header lines are numbered from 1 across files in name order.
        """
        header_positions = self._header_places
        records = self._staged.filter(
            f"NOT is_blank AND place NOT IN ({', '.join(map(str, [-1, *header_positions]))})"
        )
        records = (
            records.join(broadcast(self._paths), "file", "left")
            .withColumn("file", col("path"))
            .drop("path")
        )
        if "line_no" in self.header:
            return records.withColumn("line_no", self._given_line_no())

        offsets, line_count = [], 0
        for split in self._splits:
            line_count -= split.first_filled in header_positions
            offset = {
                "start": split.first_place,
                "end": split.last_place,
                "shift": line_count + 1 - split.first_place,
            }
            blocks = range(
                split.first_place // _POSITIONS_PER_BLOCK,
                split.last_place // _POSITIONS_PER_BLOCK + 1,
            )
            offsets += [{"block": block, **offset} for block in blocks]
            line_count += split.lines
        schema = pa.schema(
            dict.fromkeys(("block", "start", "end", "shift"), pa.int64())
        )
        splits = broadcast(
            records.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
        )
        in_split = expr(
            f"place DIV {_POSITIONS_PER_BLOCK} = block AND place >= start AND place <= end"
        )
        return records.join(splits, in_split, "left").selectExpr(
            *records.columns, "place + shift AS line_no"
        )

    def table(self) -> DataFrame:
        """Return ``line_no`` plus the export's columns as strings. Missing columns are null."""
        invalid_count = sum(split.unnumbered for split in self._splits) - len(
            self._header_places
        )
        if "line_no" in self.header and invalid_count:
            raise InvalidExport(
                f"line_no is not a whole number in {invalid_count} records of {self._path}"
            )
        return self.records.select(
            "line_no", *(self.cell(name).alias(name) for name in list(self._places)[1:])
        )

    def cell(self, name: str) -> Column:
        """Return a column of the export's schema by name, or null if it is missing from the header."""
        index = self._places[name]
        return lit(None).cast("string") if index is None else col(f"cell_{index}")

    def cells(self, unknown_only: bool = False) -> list[tuple[str, Column]]:
        """Return (header name, column) pairs except ``line_no``. ``unknown_only`` also excludes schema columns."""
        excluded = self._places.values() if unknown_only else [self._places["line_no"]]
        return [
            (name, col(f"cell_{index}"))
            for index, name in enumerate(self.header)
            if index not in excluded
        ]

    @cached_property
    def _header_places(self) -> set[int]:
        header_splits = {
            split.file: split
            for split in reversed(self._splits)
            if split.first_filled is not None
        }.values()
        if len(header_splits) > 1 and not all(
            split.opens_with_header for split in header_splits
        ):
            raise InvalidExport(f"the parts of {self._path} differ in their header")
        return {split.first_filled for split in header_splits}

    def _place_of(self, *names: str | None) -> int | None:
        return next(
            (self.header.index(name) for name in names if name in self.header), None
        )

    def _given_line_no(self) -> Column:
        return self.cell("line_no").try_cast("bigint")

    def _sum_up_splits(self) -> list[Row]:
        """Collect one summary row per input split, in order. This is safe as the driver already lists every split."""
        splits = self._staged.groupBy("file", "split").agg(
            expr("min(place) AS first_place"),
            expr("max(place) AS last_place"),
            expr("min(place) FILTER (WHERE NOT is_blank) AS first_filled"),
            expr(
                "min_by(is_header, place) FILTER (WHERE NOT is_blank) AS opens_with_header"
            ),
            expr("sum(lines) AS lines"),
            count_if(~col("is_blank") & self._given_line_no().isNull()).alias(
                "unnumbered"
            ),
            *(
                count_if(col("status") == status).alias(status)
                for status in (OPEN_QUOTE, SURPLUS_FIELD)
            ),
        )
        return sorted(
            splits.join(broadcast(self._paths), "file").collect(),
            key=itemgetter("path", "split"),
        )


def read_csv_export(
    spark: SparkSession,
    folder: str,
    table: str,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Read one export, matching columns by header name and keeping their values as strings."""
    return CsvExport(spark, folder, table, aliases).table()


def _read_header(spark: SparkSession, path: str) -> tuple[bytes, str]:
    """Return the header line and line separator of the first file that has a header."""
    for uri in sorted(spark.read.text(path).inputFiles()):
        head = (
            files.read_first_bytes(spark, uri, HEADER_BYTES)
            .removeprefix(codecs.BOM_UTF8)
            .lstrip(b"\r\n")
        )
        if head:
            line, line_end = re.match(b"([^\r\n]*)(\r?\n?)", head).groups()
            return line, "\r" if line_end == b"\r" else "\n"
    return b"", "\n"


def _make_staging_fn(
    parser: CsvRecordParser, header_line: bytes
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that parses each row's ``text`` and materializes the rows with their cells and status.

    Raw text is not stored for regular records (exact field count, no quotes), as it can be rebuilt from the cells.
    Each stored column adds overhead, so the remaining metadata is bit-packed into one integer column, ``form``.
    """
    names = [f"cell_{index}" for index in range(parser.width)]
    text = col("text")
    record = col("record")
    schema = ", ".join(f"{name} string" for name in names)
    has_quotes = record.contains('"')
    # For records without quotes, splitting on commas gives the same fields as from_csv and is much cheaper.
    fields = {
        "quoted": when(has_quotes, from_csv(record, schema, QUOTE_ESCAPE_OPTIONS)),
        "plain": when(~has_quotes, F.split(record, ",")),
    }
    is_regular = size("plain") == parser.width
    cells = [
        f"nullif(coalesce(quoted.{name}, get(plain, {index})), '') AS {name}"
        for index, name in enumerate(names)
    ]
    flags = {
        "ends_in_cr": text.endswith("\r"),
        "is_blank": record == "",
        "is_header": record.cast("binary") == lit(header_line),
    }
    statuses = lit(list(_STATUSES))
    bit_field = col("form")
    status = when(is_regular, 0).otherwise(
        array_position(statuses, parser.status(record)) - 1
    )
    line_count = (
        when(text.contains(parser.separator), size(F.split(text, parser.separator)))
        .otherwise(1)
        .cast("bigint")
    )
    packed = (
        sum(flag.cast("int") * 2**bit for bit, flag in enumerate(flags.values()))
        + 8 * status
        + 32 * line_count
    )
    stored_cols = [
        when(is_regular, None).otherwise(text).alias("irregular_text"),
        packed.alias("form"),
    ]
    unpacked_cols = {
        **{name: bit_field.bitwiseAND(2**bit) != 0 for bit, name in enumerate(flags)},
        "lines": shiftright(bit_field, 5),
        "status": get(statuses, shiftright(bit_field, 3).bitwiseAND(3).cast("int")),
    }
    rebuilt_text = (
        f"array_join(array({', '.join(names)}), ',', '') || IF(ends_in_cr, chr(13), '')"
    )

    def stage_rows(df: DataFrame) -> DataFrame:
        parsed = df.withColumn("record", strip_trailing_cr(text)).withColumns(fields)
        staged = materialize(
            parsed.select("file", "split", "place", *stored_cols, *map(expr, cells)),
            compression="zstd",
        )
        unpacked = staged.withColumns(unpacked_cols).drop("form")
        return unpacked.selectExpr(
            "*", f"coalesce(irregular_text, {rebuilt_text}) AS text"
        )

    return stage_rows
