import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from gapwright.plans import completeness
from gapwright.sources.scratch import ScratchSpace, get_shared_folder
from gapwright.sources.sql_files import run_sql_file
from tests.support import day, create_df, collect_rows, collect_sorted_rows

SCHEMA = "key string, date date, value bigint"
OLD, NEW = day("2023-06-01"), day("2024-06-01")


@pytest.fixture(
    params=[{}, {"filed_by": "date", "clustered_by": ["key"]}], ids=["flat", "monthly"]
)
def table(request, spark, warehouse):
    table = warehouse.table("things", SCHEMA, **request.param)
    table.append(create_df(spark, SCHEMA, [("a", OLD, 1), ("b", NEW, 2)]))
    return table


def values(table):
    return collect_sorted_rows(table.read().select("key", "value"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table("things", SCHEMA)
    assert not table.exists()
    table.create()
    assert table.exists() and table.read().isEmpty()
    assert table.read().dtypes == [
        ("key", "string"),
        ("date", "date"),
        ("value", "bigint"),
    ]


def test_create_leaves_existing_table_unchanged(table):
    table.create()
    assert values(table) == [("a", 1), ("b", 2)]


def test_append_matches_columns_by_name(spark, table):
    appended_df = table.append(
        create_df(spark, "extra int, date date, key string", [(9, NEW, "c")])
    )
    assert collect_rows(appended_df) == [("c", NEW, None)]
    assert values(table) == [("a", 1), ("b", 2), ("c", None)]


def test_append_new_skips_only_existing_keys(spark, table):
    table.append_new(
        create_df(spark, SCHEMA, [("b", NEW, 8), ("c", NEW, 9)]), ["key", "date"]
    )
    assert values(table) == [("a", 1), ("b", 2), ("c", 9)]


def test_replace_accepts_rows_read_from_same_table(table):
    original_df = table.read()
    table.load(original_df.filter("key = 'b'"), "replace")
    assert values(table) == [("b", 2)]
    assert original_df.count() == 2
    table.replace(original_df.limit(0))
    assert values(table) == []


def test_load_rejects_unknown_mode(table):
    with pytest.raises(ValueError, match="overwrite"):
        table.load(table.read(), "overwrite")


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("bigint"))
        )
    assert values(table) == [("a", 1), ("b", 2)]


def test_uncommitted_files_are_ignored(spark, table):
    df = create_df(spark, SCHEMA, [("c", NEW, 3)])
    uncommitted_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/000000002-replace")
    assert values(table) == [("a", 1), ("b", 2)]
    table.append(df)
    assert values(table) == [("a", 1), ("b", 2), ("c", 3)]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    unchanged_folders = table.live_folders(["2023-06"])
    table.upsert(
        create_df(spark, SCHEMA, [("b", NEW, 8), ("c", NEW, 9)]), ["key", "date"]
    )
    assert values(table) == [("a", 1), ("b", 8), ("c", 9)]
    assert table.live_folders(["2023-06"]) == unchanged_folders


def test_upserts_write_deltas_and_compact_at_revision_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("gapwright.sources.table.MAX_REVISIONS", 4)
    table = warehouse.table("things", SCHEMA)
    table.upsert(
        create_df(spark, SCHEMA, [("a", OLD, 1), ("b", OLD, 2), ("b", NEW, 3)]), ["key"]
    )
    table.upsert(create_df(spark, SCHEMA, [("b", NEW, 4), ("c", NEW, 5)]), ["key"])
    table.upsert(create_df(spark, SCHEMA, [("b", NEW, 6)]), ["key"])
    table.append(create_df(spark, SCHEMA, [("c", OLD, 7)]))
    assert [spark.read.parquet(folder).count() for folder in table.live_folders()] == [
        3,
        2,
        1,
        1,
    ]
    assert values(table) == [("a", 1), ("b", 6), ("c", 5), ("c", 7)]
    table.upsert(create_df(spark, SCHEMA, [("c", NEW, 8)]), ["key"])
    assert len(table.live_folders()) == 1 and values(table) == [
        ("a", 1),
        ("b", 6),
        ("c", 8),
    ]


def test_single_day_lookup_prunes_partitions_and_pushes_down_date_filter(
    spark, warehouse, capsys
):
    table = warehouse.table("things", SCHEMA, filed_by="date")
    table.append(create_df(spark, SCHEMA, [("a", day("2024-05-31"), 1), ("a", NEW, 2)]))
    matched_df = table.matching(
        create_df(spark, SCHEMA, [("a", NEW, 0)]), ["key", "date"]
    )
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "part=2024-06"
    }
    matched_df.explain("formatted")
    assert "LessThanOrEqual(date,2024-06-01)" in capsys.readouterr().out


def test_compaction_merges_only_partitions_over_folder_limit(spark, table):
    table.append(create_df(spark, SCHEMA, [("c", NEW, 3)]))
    original_folders = table.live_folders()
    unchanged_folders = table.live_folders(["2023-06"])
    table.compact(max_folders=2)
    assert table.live_folders() == original_folders
    table.compact()
    assert len(table.live_folders()) == len(original_folders) - 1
    assert table.live_folders(["2023-06"]) == unchanged_folders
    assert values(table) == [("a", 1), ("b", 2), ("c", 3)]


def test_table_is_readable_without_superseded_folders(
    spark, warehouse, table, tmp_path
):
    assert table.superseded_folders() == []
    table.upsert(create_df(spark, SCHEMA, [("b", NEW, 8)]), ["key", "date"])
    table.compact()
    superseded = table.superseded_folders()
    assert superseded and list(warehouse.superseded_folders()) == superseded

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded]

    copy_path = shutil.copytree(table.path, tmp_path / "copy", ignore=ignore_superseded)
    assert values(replace(table, path=str(copy_path))) == [("a", 1), ("b", 8)]


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_catalog_reflects_latest_coverage_table(spark, sample, awkward):
    for input_dir in (sample, awkward):
        completeness.coverage_status(spark, input_dir)
        tickers = collect_sorted_rows(
            completeness.ticker_date_span(spark, input_dir).select("ticker")
        )
        assert (
            collect_sorted_rows(spark.sql("SELECT ticker FROM missing_dates_range"))
            == tickers
        )
        assert (
            collect_sorted_rows(spark.sql("SELECT ticker FROM stock_dates")) == tickers
        )
        assert spark.table("overall_dates").count() == 1


def test_run_sql_file_binds_named_parameters(spark, tmp_path):
    sql_file = tmp_path / "above.sql"
    sql_file.write_text("SELECT id FROM numbers WHERE id > :least")
    assert collect_sorted_rows(
        run_sql_file(spark, sql_file, {"numbers": spark.range(4)}, {"least": 2})
    ) == [(3,)]
