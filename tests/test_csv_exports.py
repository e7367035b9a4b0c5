"""Tests for reading and ingesting CSV exports. All records are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, raise_error, size, when

from earlybell.plans.daily_run import ingest_csv_exports, score_with_roster_columns
from earlybell.quality.damage import salvage_export
from earlybell.sources import csv_records
from earlybell.sources.csv_exports import CsvExport, read_csv_export
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    METRICS,
    NOTES,
    ROSTER,
    InvalidExport,
)
from earlybell.storage.spreadsheet import save_spreadsheet
from tests.support import (
    assert_same_rows,
    run_reference_query,
    frame,
    list_scratch_folders,
    read_table_rows,
    write_csv,
    write_csv_exports,
)


@pytest.mark.parametrize(("parts", "numbered"), [(1, False), (3, False), (3, True)])
def test_ingestion_does_not_depend_on_how_files_are_split(
    spark, odd_dir, tmp_path, parts, numbered
):
    input_dir = write_csv_exports(odd_dir, tmp_path / "in", parts, numbered)
    assert_same_rows(
        ingest_csv_exports(spark, input_dir, str(tmp_path / "out")),
        run_reference_query("student_table", odd_dir),
    )
    events_df = spark.read.parquet(str(tmp_path / "out" / "quality_events"))
    assert events_df.count() == len(run_reference_query("quality_events", odd_dir))


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    header = ["note_text", "a.b", "date", "student_id", "student_id", ""]
    records = [
        ['say "hi",\nthen \\', "x", "2026-9-1", "007", "other", ""],
        [" padded "],
    ]
    write_csv(
        tmp_path / EXPORT_FILE_NAMES[NOTES],
        header,
        records,
        encoding="utf-8-sig",
        line_end="\r\n",
    )
    assert sorted(read_csv_export(spark, str(tmp_path), NOTES).collect()) == [
        (1, None, "007", None, "2026-9-1", 'say "hi",\nthen \\'),
        (3, None, None, None, None, " padded "),
    ]
    assert (
        min(
            read_csv_export(
                spark, str(tmp_path), NOTES, aliases={"note_id": "a.b"}
            ).collect()
        ).note_id
        == "x"
    )


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_arbitrary_text_round_trips(spark, tmp_path, line_breaks):
    alphabet = (
        f'a ,,""\\#\t\0\x1a\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}ب🎉{line_breaks}'
    )
    rng = random.Random(7)
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)),
    ]
    notes = [(line_no, *rng.choices(texts, k=5)) for line_no in range(3000)]
    # Put line_no in the last column so that a record can start with any character.
    notes_df = frame(spark, notes, NOTES).select(*EXPORT_COLUMNS[NOTES], "line_no")
    written_df = save_spreadsheet(notes_df, str(tmp_path / EXPORT_FILE_NAMES[NOTES]))
    assert (
        sorted(written_df.select("line_no", *EXPORT_COLUMNS[NOTES]).collect()) == notes
    )
    expected = [tuple(None if cell == "" else cell for cell in note) for note in notes]
    assert sorted(read_csv_export(spark, str(tmp_path), NOTES).collect()) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_embedded_line_breaks_are_preserved(spark, tmp_path, line_end):
    texts = ["one\ntwo", "one\r\ntwo", "one\rtwo\n", "plain"]
    write_csv(
        tmp_path / EXPORT_FILE_NAMES[NOTES],
        ["note_text"],
        zip(texts),
        line_end=line_end,
    )
    assert [
        note.note_text
        for note in sorted(read_csv_export(spark, str(tmp_path), NOTES).collect())
    ] == texts


@pytest.fixture
def large_files(spark, monkeypatch):
    """Simulate large files by reading files of a few kilobytes in many splits and chunks."""
    monkeypatch.setattr(csv_records, "CHUNK_LINES", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_is_split_and_preserves_record_order(spark, tmp_path, large_files):
    rows = [[student_id, "a,b"] for student_id in range(1, 3001)]
    write_csv(tmp_path / EXPORT_FILE_NAMES[METRICS], ["student_id", "date"], rows)
    records_df = read_csv_export(spark, str(tmp_path), METRICS)
    assert len(records_df.inputFiles()) > 1
    assert sorted(records_df.select("line_no", "student_id").collect()) == [
        (line_no, str(line_no)) for line_no in range(1, 3001)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_in_large_files_match_python_csv_reader(
    spark, tmp_path, large_files, line_end
):
    def random_field():
        text = "".join(rng.choices('a,"\n\n\r🎉', k=rng.choice([0, 1, 3, 40])))
        return rng.choice(
            [
                '"' + text.replace('"', '""') + '"',
                '"' + "\n" * 9 + '"',
                '5" tall',
                "plain",
                "",
            ]
        )

    rng = random.Random(8)
    export_dir = tmp_path / EXPORT_FILE_NAMES[NOTES]
    expected = []
    line_no = 1
    export_dir.mkdir()
    for part in range(2):
        content = line_end.join(
            [
                "student_id,note_text",
                *(f"{random_field()},{random_field()}" for _ in range(400)),
            ]
        )
        (export_dir / f"part-{part}.csv").write_text(
            content, encoding="utf-8-sig", newline=""
        )
        for row in list(csv.reader(io.StringIO(content, newline="")))[1:]:
            expected.append((line_no, *(cell or None for cell in row)))
            line_no += 1 + "".join(row).count("\n")
    notes_df = read_csv_export(spark, str(tmp_path), NOTES).select(
        "line_no", "student_id", "note_text"
    )
    assert sorted(notes_df.collect()) == expected


@pytest.mark.parametrize(
    ("content", "notes"),
    [
        ('S1,"call\n"\n' * 600, ["call\n"] * 600),
        # Intentionally malformed: the final quote would close a record with a missing field.
        (
            '"cut\n' + "S1,plain\n" * 600 + 'S2,late"\n',
            [None, *["plain"] * 600, 'late"'],
        ),
    ],
    ids=["notes that end in a line break", "a quote that closes much later"],
)
def test_collect_list_is_bounded_to_one_record(
    spark, tmp_path, large_files, monkeypatch, content, notes
):
    def bounded_collect_list(column):
        lines = original_collect_list(column)
        return when(size(lines) <= 2, lines).otherwise(
            raise_error("gathered more than one record")
        )

    original_collect_list = collect_list
    monkeypatch.setattr(F, "collect_list", bounded_collect_list)
    (tmp_path / EXPORT_FILE_NAMES[NOTES]).write_text(
        f"student_id,note_text\n{content}", newline=""
    )
    assert [
        note.note_text
        for note in sorted(read_csv_export(spark, str(tmp_path), NOTES).collect())
    ] == notes


@pytest.mark.parametrize(("width", "chunk_lines"), [(1, 1), (2, 3), (4, 7), (3, 500)])
def test_join_lines_matches_sequential_parsing(spark, monkeypatch, width, chunk_lines):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", chunk_lines)
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*+(?<!")(?<!"\r))'
    record_pattern = re.compile(
        rf"({field_pattern}(?:,{field_pattern}){{{width - 1},}}\r?|[^\n]*)\n"
    )
    # Synthetic fragments of valid and intentionally malformed records.
    fragments = [
        '"',
        '"',
        'a,"',
        'a,a,"',
        '",a',
        '","',
        '",a,"',
        '""',
        "a",
        ",",
        "",
        "\r",
    ]
    rng, rows, expected = random.Random(width), [], []
    for file in "abcdefgh":
        lines = [
            "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 1, 2, 3])))
            for _ in range(600)
        ]
        rows += [
            (file, position // 100, position, line)
            for position, line in enumerate(lines)
        ]
        position = 0
        for text in record_pattern.findall("\n".join(lines) + "\n"):
            expected.append((file, position // 100, position, text))
            position += 1 + text.count("\n")
    lines_df = spark.createDataFrame(
        rows, "file string, split bigint, place bigint, text string"
    )
    assert (
        sorted(csv_records.CsvRecordParser(width).join_lines(lines_df).collect())
        == expected
    )


def test_unclosed_quotes_do_not_restage_export(spark, tmp_path):
    # Intentionally malformed: every hundredth record ends in an unclosed quoted field.
    lines = [
        f"S{index}," + ('"cut' if index % 100 == 0 else "plain")
        for index in range(2000)
    ]
    (tmp_path / EXPORT_FILE_NAMES[NOTES]).write_text(
        "\n".join(["student_id,note_text", *lines])
    )
    scratch_before = list_scratch_folders(spark)
    export = CsvExport(spark, str(tmp_path), NOTES)
    assert export.damage == {"open_quote": 20, "surplus_field": 0}
    assert sorted(export.records.select("line_no", "text").collect()) == list(
        enumerate(lines, start=1)
    )
    staged_count = sum(
        spark.read.parquet(str(folder / "rows")).count()
        for folder in list_scratch_folders(spark) - scratch_before
    )
    assert staged_count < 1.1 * len(lines)


def test_multiline_records_are_parsed_above_line_broadcast_threshold(
    spark, tmp_path, large_files, monkeypatch
):
    monkeypatch.setattr(csv_records, "BROADCAST_LINES", 0)
    texts = ["one\ntwo", "plain", "over several splits\n" * 400, "a,b"] * 3
    write_csv(tmp_path / EXPORT_FILE_NAMES[NOTES], ["note_text"], zip(texts))
    assert [
        note.note_text
        for note in sorted(read_csv_export(spark, str(tmp_path), NOTES).collect())
    ] == texts


def test_multiline_records_do_not_restage_single_line_records(spark, tmp_path):
    texts = ["one\ntwo" if index % 100 == 0 else "plain" for index in range(2000)]
    write_csv(tmp_path / EXPORT_FILE_NAMES[NOTES], ["note_text"], zip(texts))
    scratch_before = list_scratch_folders(spark)
    assert [
        note.note_text
        for note in sorted(read_csv_export(spark, str(tmp_path), NOTES).collect())
    ] == texts
    staged_count = sum(
        spark.read.parquet(str(folder / "rows")).count()
        for folder in list_scratch_folders(spark) - scratch_before
    )
    assert staged_count < 1.1 * len(texts)


def test_multiline_records_are_parsed_above_block_broadcast_threshold(
    spark, tmp_path, large_files, monkeypatch
):
    monkeypatch.setattr(csv_records, "BROADCAST_BLOCKS", 0)
    texts = ["one\ntwo", "plain", "over several splits\n" * 400, "a,b"] * 3
    write_csv(tmp_path / EXPORT_FILE_NAMES[NOTES], ["note_text"], zip(texts))
    assert [
        note.note_text
        for note in sorted(read_csv_export(spark, str(tmp_path), NOTES).collect())
    ] == texts


def test_records_include_source_file_without_staging_its_path(spark, tmp_path):
    parts = [
        tmp_path / EXPORT_FILE_NAMES[ROSTER] / f"part {index}.csv" for index in range(6)
    ]
    for index, part in enumerate(parts):
        write_csv(part, ["student_id"], [[f"S{index}"]])
    scratch_before = list_scratch_folders(spark)
    records_df = CsvExport(spark, str(tmp_path), ROSTER).records.select(
        "line_no", "text", "file"
    )
    expected = [
        (index + 1, f"S{index}", part.as_uri().replace("///", "/"))
        for index, part in enumerate(parts)
    ]
    assert sorted(records_df.collect()) == expected
    [staging_dir] = list_scratch_folders(spark) - scratch_before
    assert ".csv" not in str(spark.read.parquet(str(staging_dir / "rows")).collect())


def test_large_part_files_require_matching_headers(spark, tmp_path, large_files):
    for part, header in enumerate(
        [["student_id", "note_text"], ["note_text", "student_id"]]
    ):
        write_csv(
            tmp_path / EXPORT_FILE_NAMES[NOTES] / f"part-{part}.csv",
            header,
            [["one", "two\nlines"]],
        )
    with pytest.raises(ValueError, match="differ in their header"):
        read_csv_export(spark, str(tmp_path), NOTES)


@pytest.mark.parametrize(
    "content", ["", "\n\n", "\N{BYTE ORDER MARK}", "student_id,campus_id\n"]
)
def test_file_without_records_returns_empty_dataframe(spark, tmp_path, content):
    (tmp_path / EXPORT_FILE_NAMES[ROSTER]).write_text(content, encoding="utf-8")
    roster_df = read_csv_export(spark, str(tmp_path), ROSTER)
    assert (
        roster_df.columns == ["line_no", *EXPORT_COLUMNS[ROSTER]]
        and roster_df.isEmpty()
    )


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_export(spark, str(tmp_path), ROSTER)


@pytest.mark.parametrize(
    ("content", "first"),
    [
        ('\r\nS1,"A\nl",C1\nS2,Bo,C2\nS3,Cy,C3\n', ("A\nl", "C1")),
        ('\nS1,"A\r\nl",C1\r\nS2,Bo,C2\r\n\r\nS3,Cy,C3', ("A\r\nl", "C1")),
        ('\nS1,"Al,C1\nS2,Bo,C2\nS3,Cy,C3\n', ("Al,C1", None)),
        ('\nS1,"Al,C1\r\nS2,"Bo",C2\nS3,Cy,"C3"\r\n', ("Al,C1", None)),
        ('\nS1,"Al" ,C1,surplus\nS2,Bo,C2\nS3,Cy,C3\n', ("Al", "C1")),
    ],
)
def test_mixed_line_endings_and_malformed_quotes_do_not_drop_records(
    spark, tmp_path, content, first
):
    (tmp_path / EXPORT_FILE_NAMES[ROSTER]).write_text(
        f"student_id,student_name,campus_id{content}", newline=""
    )
    roster = sorted(read_csv_export(spark, str(tmp_path), ROSTER).collect())
    assert [student[1:4] for student in roster] == [
        ("S1", *first),
        ("S2", "Bo", "C2"),
        ("S3", "Cy", "C3"),
    ]


@pytest.mark.parametrize("in_pieces", [False, True])
def test_malformed_records_are_detected_and_logged_regardless_of_splits(
    spark, tmp_path, request, caplog, in_pieces
):
    # Valid and intentionally malformed records: (record suffix, expected status, note text if valid).
    cases = [
        (',"cut', "open_quote", None),
        (",,,plain", "sound", "plain"),
        (
            ',,,"\n\n\n\nlong, ""and"" quoted\r\n"',
            "sound",
            '\n\n\n\nlong, "and" quoted\r\n',
        ),
        (',,,", a, b"', "sound", ", a, b"),
        (',,,"two\nlines",x', "surplus_field", None),
        (",,,plain,", "surplus_field", None),
    ]
    if in_pieces:
        request.getfixturevalue("large_files")
    records = list(enumerate(random.Random(9).choices(cases, k=600)))
    lines = (
        f"{line_no},N,Private{line_no}{suffix}" + "\r\n"[line_no % 2 :]
        for line_no, (suffix, _, _) in records
    )
    header = ",".join(["line_no", *EXPORT_COLUMNS[NOTES]])
    (tmp_path / EXPORT_FILE_NAMES[NOTES]).write_text(
        f"{header}\r\n{''.join(lines)}", newline=""
    )

    actual = salvage_export(
        spark, str(tmp_path), NOTES, str(tmp_path / "out")
    ).collect()
    assert sorted(actual) == [
        (
            NOTES,
            line_no,
            status,
            f"Private{line_no}",
            note and ["N", f"Private{line_no}", None, None, note],
        )
        for line_no, (_, status, note) in records
    ]
    quarantined = read_table_rows(tmp_path / "out" / "damaged_records", NOTES)
    malformed = {
        (f"{line_no},N,Private{line_no}{suffix}", status)
        for line_no, (suffix, status, note) in records
        if not note
    }
    assert {(row["raw_text"], row["reason"]) for row in quarantined} == malformed
    assert len(read_table_rows(tmp_path / "out" / "recovered", NOTES)) == len(
        records
    ) - len(malformed)
    assert "Damaged records" in caplog.text and "Private" not in caplog.text


@pytest.mark.parametrize("line_no", ["N/A", ""])
def test_invalid_line_number_raises_descriptive_error(spark, tmp_path, line_no):
    write_csv(
        tmp_path / EXPORT_FILE_NAMES[ROSTER],
        ["line_no", "student_id"],
        [[1, "S1"], [line_no, "S2"]],
    )
    with pytest.raises(
        InvalidExport, match="line_no is not a whole number in 1 records"
    ):
        read_csv_export(spark, str(tmp_path), ROSTER)


def test_compressed_export_without_line_numbers_is_staged_once(spark, tmp_path):
    (tmp_path / EXPORT_FILE_NAMES[ROSTER]).mkdir()
    (tmp_path / EXPORT_FILE_NAMES[ROSTER] / "all of it.csv.gz").write_bytes(
        gzip.compress(b"student_id\nS1\nS2\n")
    )
    scratch_before = list_scratch_folders(spark)
    assert sorted(
        row[:2] for row in read_csv_export(spark, str(tmp_path), ROSTER).collect()
    ) == [(1, "S1"), (2, "S2")]
    assert len(list_scratch_folders(spark) - scratch_before) == 1


def test_staging_preserves_raw_record_text(spark, tmp_path):
    lines = ["S1,Al,C1", "S2,,C2\r", ",,", " S3 ,ب,", "S4", "S5,Bo,C5,", '"S6",Cy,""\r']
    content = "\n".join(["student_id,student_name,campus_id", *lines, ""])
    (tmp_path / EXPORT_FILE_NAMES[ROSTER]).write_text(
        content, encoding="utf-8", newline=""
    )
    records_df = CsvExport(spark, str(tmp_path), ROSTER).records
    assert sorted(records_df.select("line_no", "text").collect()) == list(
        enumerate(lines, start=1)
    )


def test_ingestion_writes_nothing_if_an_export_is_missing(spark, tmp_path):
    for table in (ROSTER, METRICS):
        write_csv(tmp_path / EXPORT_FILE_NAMES[table], ["student_id"], [["S1"]])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_csv_exports(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_arbitrary_extra_roster_columns_pass_through_to_student_table(
    spark, empty_dir, tmp_path
):
    input_dir = write_csv_exports(empty_dir, tmp_path / "in")
    header = ["Bus `No.`", "student_id", "Risk_Score", "", "Bus `No.`"]
    records = [
        ["old", "S1", "old", "old", "old"],
        [" 7 ", "S1", "N/A", "x"],
        ["8", "", "high"],
    ]
    write_csv(tmp_path / "in" / EXPORT_FILE_NAMES[ROSTER], header, records)
    column_names = ["Bus `No.`", "roster_Risk_Score", "roster_", "roster_Bus `No.`"]
    values_by_student = {
        "S1": [" 7 ", None, "x", None],
        "UNKNOWN_001": ["8", "high", None, None],
    }
    assert set(score_with_roster_columns(spark, input_dir).collect()) == {
        (student_id, name, position + 1, values[position], 90.0)
        for student_id, values in values_by_student.items()
        for position, name in enumerate(column_names)
    }
