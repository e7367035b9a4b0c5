"""Tests for stored tables under duplicate, out-of-order and interrupted updates."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from earlybell.ingest.exports import Exports
from earlybell.plans.campus_scores import CampusScoreStore
from earlybell.plans.roster_store import RosterStore, apply_roster_delivery
from earlybell.plans.score_store import ScoreStore, apply_activity_delivery
from earlybell.session import SHARED_FOLDER_SETTING, shared_folder
from earlybell.settings import COURSE_SETTINGS
from earlybell.sources.tables import METRICS, NOTES, ROSTER
from earlybell.storage import keyed_table
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import materialize, save_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_file_mtimes,
    frame,
    list_scratch_folders,
    stopping_after,
    read_table_rows,
    write_tables,
)

KEY_AMOUNT_SCHEMA = "key string, amount int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA, ["key"])


def test_upsert_updates_and_deletes_idempotently_across_snapshots(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    assert table.read().isEmpty()
    changes = [{"a": 1, "b": 2}, {"b": None, "c": 3}, {"a": 4}, {"b": 5, "c": None}, {}]
    expected = {}
    for i, change in enumerate(changes):
        written_df = table.upsert(
            f"day {i}/+",
            frame(spark, change.items(), KEY_AMOUNT_SCHEMA),
            remove_where=isnull("amount"),
        )
        assert (
            table.upsert(
                f"day {i}/+", frame(spark, [("z", 9)], KEY_AMOUNT_SCHEMA)
            ).collect()
            == written_df.collect()
        )
        expected = {
            key: amount
            for key, amount in (expected | change).items()
            if amount is not None
        }
        assert dict(table.read().collect()) == expected
    assert table.upsert(
        "day 0/+", frame(spark, [("z", 9)], KEY_AMOUNT_SCHEMA)
    ).isEmpty()
    assert dict(table.read().collect()) == expected


def test_rewrite_replaces_all_rows_idempotently_and_supersedes_old_folders(
    spark, table
):
    table.upsert("first", frame(spark, [("a", 1)], KEY_AMOUNT_SCHEMA))
    old_files = table.read().inputFiles()
    assert not table.superseded_folders()
    for rows in ([("b", 2)], [("c", 3)]):
        table.rewrite("second", frame(spark, rows, KEY_AMOUNT_SCHEMA))
    [folder] = table.superseded_folders()
    assert table.read().collect() == [("b", 2)] and all(
        folder in path for path in old_files
    )
    assert not table.upsert(
        "first", frame(spark, [("a", 1)], KEY_AMOUNT_SCHEMA)
    ).inputFiles()


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert("first", frame(spark, [("a", 1)], KEY_AMOUNT_SCHEMA))
    failing_df = spark.range(4).select(
        col("id").alias("key"), assert_true(col("id") < 3, "lost").alias("amount")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert("second", failing_df)
    assert table.read().collect() == [("a", 1)] and not table.has_applied("second")


def test_save_table_overwrites_only_library_owned_paths(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            save_table(spark.range(num_rows), str(tmp_path / "ours")).count()
            == num_rows
        )
    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), str(tmp_path / "theirs"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)


def test_roster_store_handles_late_and_duplicate_deliveries(spark, tmp_path):
    # Student names are synthetic.
    later_dir = write_tables(
        tmp_path / "later",
        student_metadata=[(8, "S1", "N/A", "C2"), (9, " ", "Nameless")],
    )
    earlier_dir = write_tables(
        tmp_path / "earlier",
        student_metadata=[(1, "S1", "Lina", "C1"), (2, "S2", "Omar", " ")],
    )
    for i, delivery_dir in enumerate([later_dir, earlier_dir, later_dir]):
        roster_df = apply_roster_delivery(
            spark, delivery_dir, str(tmp_path), f"delivery-{i}"
        )
    assert sorted(row[:5] for row in roster_df.collect()) == [
        ("S1", 8, 1, None, "C2"),
        ("S2", 2, 2, "Omar", " "),
    ]
    assert [
        row.line_no
        for row in RosterStore(spark, str(tmp_path)).quarantine.read().collect()
    ] == [9]


def test_incremental_scores_match_full_run_after_interruption(
    spark, odd_dir, tmp_path, small_slices
):
    def apply_batch(batch_no):
        activity = {
            name: read_table_rows(odd_dir, name)[batch_no::3]
            for name in (METRICS, NOTES)
        }
        folder = tmp_path / f"in-{len(list(tmp_path.iterdir()))}"
        data_dir = write_tables(
            folder, student_metadata=read_table_rows(odd_dir, ROSTER), **activity
        )
        return apply_activity_delivery(
            spark, data_dir, str(tmp_path / "out"), f"part-{batch_no}"
        )

    apply_batch(0)
    with stopping_after("activity"):
        apply_batch(1)
    for batch_no in (1, 2, 1):
        scores_df = apply_batch(batch_no)
    assert_same_rows(scores_df, run_reference_query("delivered_scores", odd_dir))


def test_campus_refresh_deletes_removed_students_and_leaves_other_campuses_unchanged(
    spark, tmp_path
):
    def make_exports(name, roster):
        return Exports.from_tables(
            spark, write_tables(tmp_path / name, student_metadata=roster)
        )

    store = CampusScoreStore(spark, str(tmp_path / "out"))
    next_day = date(2026, 9, 15)
    campus_a_rows = [
        (1, "stays", None, "A"),
        (2, "leaves", None, "A"),
        (5, "moves", None, "A"),
    ]
    initial_exports = make_exports("before", [*campus_a_rows, (3, "other", None, "B")])
    updated_exports = make_exports(
        "after",
        [(1, "stays", None, "A"), (4, "joins", None, "A"), (5, "moves", None, "B")],
    )
    store.score_all(initial_exports, COURSE_SETTINGS)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    store.refresh(updated_exports, replace(COURSE_SETTINGS, as_of=next_day), ["A"])
    dates = dict(store.table.read().select("student_id", "as_of").collect())
    assert dates == {
        "stays": next_day,
        "joins": next_day,
        "moves": next_day,
        "other": COURSE_SETTINGS.as_of,
    }
    assert sorted(
        row[0] for row in store.table.read_where(col("campus_id") == "A").collect()
    ) == ["joins", "stays"]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "out").items()


def test_lookups_and_snapshots_access_only_matching_bucket(spark, table, monkeypatch):
    def get_buckets(paths):
        return {
            str(path).split("_bucket=")[1].split("/")[0]
            for path in paths
            if "_bucket=" in str(path)
        }

    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    table.upsert(
        "all", frame(spark, [(str(i), 0) for i in range(100)], KEY_AMOUNT_SCHEMA)
    )
    before = get_file_mtimes(table.path)
    update_df = frame(spark, [("7", 1)], KEY_AMOUNT_SCHEMA)
    for label in ("first", "second"):
        table.upsert(label, update_df)
    scanned = get_buckets(table.read(matching=update_df.select("key")).inputFiles())
    assert (
        len(scanned) == 1 < len(get_buckets(before))
        and get_buckets(get_file_mtimes(table.path).keys() - before.keys()) == scanned
    )
    assert dict(table.read().collect()) == {str(i): i == 7 for i in range(100)}


def test_small_delivery_writes_only_changed_rows_and_cleans_up_scratch_folders(
    spark, tmp_path
):
    def count_stored_rows(table):
        return spark.read.parquet(
            f"{table.path}/data", recursiveFileLookup=True
        ).count()

    roster_df = frame(
        spark,
        [(f"S{i}", "C1") for i in range(50)],
        "student_id string, campus_id string",
    )
    store = ScoreStore(spark, str(tmp_path), COURSE_SETTINGS)
    notes_df = frame(spark, [], NOTES)
    store.deliver(
        "all",
        roster_df,
        frame(spark, [(i, f"S{i}", None, "30", "1") for i in range(50)], METRICS),
        notes_df,
    )
    before = list_scratch_folders(spark)
    store.deliver(
        "one",
        roster_df.filter("student_id != 'S0'"),
        frame(spark, [(99, "S7", None, "5", "1")], METRICS),
        notes_df,
    )
    assert (
        count_stored_rows(store.activity),
        count_stored_rows(store.scores),
        list_scratch_folders(spark),
    ) == (51, 52, before)
    attendance_days = dict(
        store.scores.read().select("student_id", "attendance_days").collect()
    )
    assert attendance_days == {f"S{i}": 1 + (i == 7) for i in range(1, 50)}
