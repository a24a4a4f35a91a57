import itertools
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    SimulatedInterruption,
    row_counts,
    list_leftover_work_dirs,
    stopped_at,
)
from tillbook.operators.columns import create_literal_df
from tillbook.session import run_concurrently
from tillbook.storage.csv_files import round_trip_csv
from tillbook.storage.files import Journal, Location, work_folder
from tillbook.storage.mutable import MutableTable
from tillbook.storage.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    new_scratch_folder,
    tidy_scratch,
)


def make_keyed_df(spark, *rows):
    return create_literal_df(spark, rows, "k int, v string, part int")


def test_csv_round_trip_preserves_arbitrary_strings(spark, warehouse):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "#", "NULL", "商", "\t", "﻿"]
    values = [None, *map("".join, itertools.product(tokens, repeat=3))]
    df = create_literal_df(spark, zip(values, reversed(values)), "a string, b string")
    assert row_counts(round_trip_csv(df, warehouse.folder("texts"))) == row_counts(df)


def test_csv_round_trip_preserves_typed_values(spark, warehouse):
    values = [
        (
            2**62 + 1,
            Decimal("0.00"),
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 59, 59, 999999),
        ),
        (None,) * 4,
    ]
    df = create_literal_df(
        spark, values, "n bigint, amount decimal(18,2), day date, at timestamp_ntz"
    )
    assert row_counts(round_trip_csv(df, warehouse.folder("typed"))) == Counter(values)


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_removes_only_files_created_in_its_context(spark):
    existing_df = materialise(spark.range(3))
    with tidy_scratch():
        files = [
            Path(urlparse(file).path)
            for file in materialise(spark.range(3)).inputFiles()
        ]
        assert files
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == 3


def test_scratch_cleanup_covers_child_jobs_but_not_unrelated_threads(spark):
    with ThreadPoolExecutor(1) as pool, tidy_scratch():
        other_thread_df = pool.submit(materialise, spark.range(3)).result()
        (child_job_df,) = run_concurrently(spark, materialise, [spark.range(3)])
    assert not any(
        Path(urlparse(file).path).exists() for file in child_job_df.inputFiles()
    )
    assert other_thread_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(cluster_session, "rows")


@pytest.mark.parametrize("name", ["", "..", "a/b", "_journals"])
def test_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace(name, spark.range(1))


def test_put_overwrites_only_matching_partition(spark, warehouse):
    for run, size in ((1, 1), (2, 5), (2, 2)):
        warehouse.put("numbers", spark.range(size), run=run)
    assert row_counts(warehouse.read("numbers")) == Counter([(0, 1), (0, 2), (1, 2)])


def test_work_folder_is_removed_on_error_without_affecting_other_files(warehouse):
    (warehouse.root / "other.txt").write_text("stays")
    with pytest.raises(SimulatedInterruption), work_folder(
        warehouse.root, "job"
    ) as work_dir:
        (work_dir / "draft.txt").write_text("goes")
        raise SimulatedInterruption
    assert list_leftover_work_dirs(warehouse.root.path) == []
    assert (warehouse.root / "other.txt").read_text() == "stays"


def test_journal_rejects_conflicting_concurrent_write(warehouse):
    first_writer = warehouse.journal("job")
    second_writer = warehouse.journal("job")
    first_writer.record(run=1)
    with pytest.raises(Exception, match="already exists"):
        second_writer.record(run=2)
    assert warehouse.journal("job").entry["run"] == 1


def test_replace_clears_matching_partitions_without_rewriting_others(spark, warehouse):
    table = MutableTable(warehouse, "things")
    table.replace(make_keyed_df(spark, (1, "a", 1), (2, "b", 2), (3, "c", 3)))
    unchanged_files = [file for file in table.read().inputFiles() if "part=1" in file]
    table.replace(make_keyed_df(spark, (4, "d", 3)), "part >= 2")
    assert row_counts(spark.read.parquet(warehouse.folder("things").path)) == Counter(
        [(1, "a", 1), (4, "d", 3)]
    )
    assert set(unchanged_files) <= set(table.read().inputFiles())
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_upsert_can_move_a_key_to_another_partition(spark, warehouse):
    table = MutableTable(warehouse, "things")
    table.upsert(make_keyed_df(spark, (1, "a", 1), (2, "b", 1)), ["k"])
    table.upsert(make_keyed_df(spark, (1, "moved", 2)), ["k"], partitions=[1, 2])
    assert row_counts(table.read()) == Counter([(1, "moved", 2), (2, "b", 1)])


def test_interrupted_partition_swap_is_recovered_on_next_access(spark, warehouse):
    table = MutableTable(warehouse, "things")
    table.replace(make_keyed_df(spark, (1, "kept", 1), (2, "old", 1)))
    with stopped_at(
        Journal, "record", lambda journal, **changes: changes == {"swap": None}
    ):
        table.upsert(make_keyed_df(spark, (2, "new", 1)), ["k"])
    # Simulate the corruption that a crash during the swap could cause.
    for file in Path(warehouse.folder("things").path).glob("part=1/*.parquet"):
        file.write_bytes(b"")
    assert row_counts(MutableTable(warehouse, "things").read()) == Counter(
        [(1, "kept", 1), (2, "new", 1)]
    )


def test_source_failure_leaves_table_unchanged(spark, warehouse):
    table = MutableTable(warehouse, "things")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="unreadable"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('unreadable'), id) AS id")
        )
    assert MutableTable(warehouse, "things").read().count() == 2


def test_failed_build_publishes_nothing_and_preserves_previous_version(
    spark, warehouse
):
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('unreadable'), id) AS id"
    )
    with pytest.raises(Exception, match="unreadable"):
        warehouse.replace("mart", failing_df)
    assert warehouse.published("mart") is None
    warehouse.replace("mart", spark.range(2))
    with pytest.raises(Exception, match="unreadable"):
        warehouse.replace("mart", failing_df)
    assert row_counts(warehouse.published("mart")) == Counter([(0,), (1,)])
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_journal_finds_latest_entry_without_directory_listing(warehouse, monkeypatch):
    journal = warehouse.journal("long")
    monkeypatch.delattr(Location, "last_match")
    for run in range(1, 19):
        journal.record(run=run)
        assert warehouse.journal("long").entry == {"run": run, "number": run}


def test_journal_resumes_after_oldest_entries_are_deleted(warehouse):
    journal_dir = warehouse.root / "thinned"
    (journal_dir / "0000000007.json").write_text('{"run": 3, "number": 7}')
    Journal(journal_dir).record()
    assert Journal(journal_dir).entry == {"run": 3, "number": 8}
