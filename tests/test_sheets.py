"""Tests for CSV sheets written to many small partition directories. All text is synthetic."""

import random

import pytest
from pyspark.sql.functions import col, raise_error, when

from earlybell.storage import files
from earlybell.storage.spreadsheet import (
    repartition_by_sheet,
    read_sheets,
    write_sheets,
    write_spreadsheet,
)
from tests.support import csv_records, frame

SCHEMA = "line bigint, name string, note string, score double"


@pytest.fixture
def sheets(spark):
    alphabet = 'a ,,""\\#\t\0\x1a\x85\r\n\uffff\N{LINE SEPARATOR}\N{BYTE ORDER MARK}ب🎉'
    rng = random.Random(3)
    texts = [
        None,
        "NA",
        "null",
        *("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(300)),
    ]
    scores = [None, 0.0, 1 / 3, 1e-9, 1e22, float("inf")]
    rows = [
        (line, *rng.choices(texts, k=2), rng.choice(scores), f"g{line % 7}", 0)
        for line in range(2000)
    ]
    return frame(spark, rows, f"{SCHEMA}, campus string, sheet bigint").orderBy(
        "campus", "sheet", "line"
    )


def test_write_sheets_is_byte_identical_to_write_spreadsheet(sheets, tmp_path):
    def read_partition_bytes(name):
        return {
            path.parent.name: path.read_bytes()
            for path in (tmp_path / name).glob("campus=*/part-*.csv")
        }

    write_sheets(sheets, str(tmp_path / "all sheets"), "campus", "sheet")
    write_spreadsheet(sheets.drop("sheet"), str(tmp_path / "plain"), ["campus"])
    assert read_partition_bytes("all sheets") == read_partition_bytes("plain")
    assert len(list((tmp_path / "all sheets").glob("campus=*/*"))) == 7


@pytest.mark.parametrize("mounted", [True, False])
def test_repartitioned_sheets_are_ordered_by_file_name(
    spark, tmp_path, monkeypatch, capsys, mounted
):
    if not mounted:
        monkeypatch.setattr(
            files, "full_uri", lambda spark, path: f"hdfs://cluster{path}"
        )
    # A full sheet spans multiple batches in the writer task.
    df = spark.range(90_000).selectExpr(
        "id AS line", "'g' || id % 2 AS campus", "id DIV 22000 AS sheet"
    )
    repartitioned_df = repartition_by_sheet(
        df, str(tmp_path / "sheets"), "campus", "sheet"
    )
    write_sheets(
        repartitioned_df.sortWithinPartitions("campus", "sheet", "line"),
        str(tmp_path / "sheets"),
        "campus",
        "sheet",
    )
    for campus in range(2):
        actual = csv_records(tmp_path / "sheets" / f"campus=g{campus}")
        assert [int(record["line"]) for record in actual] == list(
            range(campus, 90_000, 2)
        )
    repartitioned_df.explain()
    assert ("rangepartitioning" in capsys.readouterr().out) != mounted


def test_write_sheets_does_not_overwrite_unowned_directory(sheets, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        write_sheets(sheets, str(tmp_path / "taken"), "campus", "sheet")


@pytest.mark.parametrize("mounted", [True, False])
def test_text_round_trips_and_mounted_read_skips_partition_discovery(
    spark, sheets, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(
            files, "full_uri", lambda spark, path: f"hdfs://cluster{path}"
        )
    path = str(tmp_path / "all sheets")
    columns = ["line", "score", "note"]
    write_sheets(sheets, path, "campus", "sheet")
    actual_df = read_sheets(spark, path, SCHEMA, columns)
    assert sorted(actual_df.collect()) == sorted(sheets.select(*columns).collect())
    assert any("campus=" in name for name in actual_df.inputFiles()) != mounted


def test_rerun_after_failure_removes_stale_and_partial_sheets(spark, sheets, tmp_path):
    output_dir = tmp_path / "sheets"
    failing_expr = when(col("campus") == "g6", raise_error("stopped for the test"))
    write_sheets(sheets, str(output_dir), "campus", "sheet")
    with pytest.raises(Exception, match="stopped for the test"):
        write_sheets(
            sheets.withColumn("name", failing_expr.otherwise("written")),
            str(output_dir),
            "campus",
            "sheet",
        )
    assert not (output_dir / "_SUCCESS").exists()

    write_sheets(sheets.filter("campus = 'g1'"), str(output_dir), "campus", "sheet")
    assert (output_dir / "_SUCCESS").exists()
    assert list(output_dir.glob("campus=*/*")) == [
        output_dir / "campus=g1" / "part-000000.csv"
    ]
    assert read_sheets(spark, str(output_dir), SCHEMA, ["line"]).count() == len(
        range(1, 2000, 7)
    )
