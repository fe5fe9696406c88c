"""Tests for reading inputs and maintaining derived tables across reruns and failures."""

import csv
import itertools
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dipwatch import Lake
from dipwatch.executions.states import ENTRIES, execution_state_upsert
from dipwatch.operators import skew
from dipwatch.plans.builtin import builtin_monitor_counts
from dipwatch.sources import outputs
from dipwatch.sources.loads import Load
from dipwatch.sources.scratch import (
    create_scratch_path,
    create_scratch_dir,
    scratch_scope,
)
from dipwatch.sources.store import Store
from dipwatch.tables import latest_records
from dipwatch.tables.day_partitions import (
    UnusableTableError,
    pageview_day_partitions,
    read_days,
    write_days,
)
from dipwatch.tables.event_counts import (
    COUNTED,
    EVENT_COUNTS,
    incremental_counts_merge,
    merge_views,
)
from dipwatch.tables.extracts import counts_result_files, monitor_impression_extract
from dipwatch.tables.latest_records import LATEST_RECORDS, pageview_latest_records
from tests.compare import (
    assert_matches_sql,
    get_scanned_fields,
    get_physical_plan,
    values,
)
from tests.lakes import (
    DAY,
    utc_timestamp,
    list_data_files,
    day,
    make_event,
    make_monitor,
    pageview,
    make_state,
    write_lake,
)


class TestDayPartitions:
    @pytest.mark.parametrize("regroup", [False, True])
    def test_rows_are_copied_unchanged(self, spark, odd_root, output, regroup):
        pageview_day_partitions(spark, odd_root, regroup=regroup, output=output)
        source_df = Lake(spark, odd_root).full_pageviews
        copied_df = Lake(spark, output).full_pageviews
        assert source_df.count() == copied_df.count()
        assert source_df.exceptAll(copied_df.select(*source_df.columns)).isEmpty()

    @pytest.mark.parametrize(("own_split", "tasks"), [(None, 3), ("1GB", 3), ("1m", 6)])
    def test_limits_input_size_per_sort_task(
        self, spark, tmp_path, output, monkeypatch, own_split, tasks
    ):
        monkeypatch.setattr(outputs, "SORTED_SPLIT_BYTES", 2 << 20, raising=False)
        session = spark.newSession()
        config_key = "spark.sql.files.maxPartitionBytes"
        # Make each file cost just over 1 MB and allow a single task to read all of them.
        session.conf.set("spark.sql.files.openCostInBytes", "1m")
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        if own_split:
            session.conf.set(config_key, own_split)
        for name in "abcdef":
            root = write_lake(tmp_path / "lake", pageview=[pageview(name)])
        assert values(
            pageview_day_partitions(session, root, output=output),
            "row_count",
            "pageviews",
        ) == [(6, 6)]
        assert len(list_data_files(output)) == tasks
        assert session.conf.get(config_key, None) == own_split

    def test_rejects_invalid_input_schema(self, spark, odd_root, output):
        tests_without_completed = F.transform(
            "ab_tests", lambda test: test.dropFields("completed")
        )
        invalid_df = Lake(spark, odd_root).pageviews.withColumns(
            {"ab_tests": tests_without_completed, "path": F.lit(1)}
        )
        with pytest.raises(
            UnusableTableError,
            match="path is int, not string; ab_tests.completed is missing",
        ):
            write_days(invalid_df, output)
        assert not list_data_files(output)

    def test_read_days_prunes_other_partitions(self, spark, make_lake, output):
        pageview_day_partitions(
            spark,
            make_lake(pageview=[pageview("a"), pageview("b", day(1))]),
            output=output,
        )
        for file in list_data_files(
            f"{output}/pageview.parquet/received_date={day(1)}"
        ):
            file.write_text("corrupted for the test")
        assert values(read_days(spark, output, DAY, DAY), "page_view_id") == [("a",)]


@pytest.mark.parametrize(
    "job", [pageview_day_partitions, counts_result_files, monitor_impression_extract]
)
def test_rerun_for_one_day_overwrites_only_that_partition(
    spark, make_lake, output, job
):
    root = make_lake(
        pageview=[pageview("a"), pageview("b", day(1))], monitors=[make_monitor()]
    )
    job(spark, root, output=output)
    files_before = list_data_files(output)
    assert job(spark, root, first_day=DAY, last_day=DAY, output=output).count() == 1
    assert {file.parent.name for file in files_before - list_data_files(output)} == {
        f"received_date={DAY}"
    }
    assert len(list_data_files(output)) == len(files_before)


def test_special_characters_round_trip_through_csv(spark, make_lake, output):
    # Synthetic edge cases for CSV quoting and encoding.
    fragments = [
        "",
        " ",
        ",",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f600",
        "null",
    ]
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=3)} | {
        "browser_version",
        "x" * 100_000,
    }
    rows = [
        pageview("a", browser_version=text, component_events=[make_event(text)])
        for text in texts
    ]
    root = make_lake(pageview=[*rows, pageview("a", browser_version=None)])
    counts_df = counts_result_files(spark, root, output=output)
    assert dict(values(counts_df, "component_type", "browser_version")) == dict(
        zip(texts, texts)
    ) | {"APP_EPIC": None}

    (file,) = list_data_files(output)
    with file.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(
            row["browser_version"] for row in csv.DictReader(csv_file)
        ) == sorted([*texts, ""])


class TestLoads:
    @pytest.mark.parametrize(
        "job",
        [execution_state_upsert, incremental_counts_merge, pageview_latest_records],
    )
    def test_out_of_order_overlapping_and_repeated_loads_match_sql(
        self, spark, odd_root, output, job
    ):
        job(spark, odd_root, loads=[Load(start=day(-6))], output=output)
        merged_df = job(
            spark,
            odd_root,
            loads=[Load(end=day(-3)), Load(start=day(-6))],
            output=output,
        )
        assert_matches_sql(merged_df, job, odd_root)

    @pytest.mark.parametrize(
        ("job", "table"),
        [
            (incremental_counts_merge, EVENT_COUNTS),
            (pageview_latest_records, LATEST_RECORDS),
        ],
    )
    def test_rewrites_only_affected_partitions(
        self, spark, make_lake, output, job, table
    ):
        resent_pageview = pageview("b", event_at=utc_timestamp(day(-1), hours=10))
        root = make_lake(
            pageview=[pageview("a", day(-2)), pageview("b", day(-1)), resent_pageview]
        )
        files_before = set(
            job(spark, root, loads=[Load(end=DAY)], output=output).inputFiles()
        )
        merged_df = job(spark, root, loads=[Load(start=DAY)], output=output)
        assert merged_df.count() == 2
        assert [
            Path(file).parent.name
            for file in files_before & set(merged_df.inputFiles())
        ] == [f"{table.day}={day(-2)}"]

    def test_counts_late_rows_in_completed_load_range(self, spark, make_lake, output):
        root = make_lake(pageview=[pageview("a", day(-1)), pageview("b")])
        loads = [Load.parse(f"..{DAY}"), Load.parse(f"{DAY}..")]
        incremental_counts_merge(spark, root, loads=loads, output=output)
        write_lake(root, pageview=[pageview("c", day(-1)), pageview("d")])
        counts_df = incremental_counts_merge(spark, root, loads=loads, output=output)
        assert values(counts_df, "event_date", "impressions") == [
            (day(-1), 2),
            (DAY, 2),
        ]

    @pytest.mark.parametrize(
        "job",
        [execution_state_upsert, incremental_counts_merge, pageview_latest_records],
    )
    def test_rerun_reads_only_new_files_and_writes_no_duplicates(
        self, spark, make_lake, output, monkeypatch, job
    ):
        def count_stored_rows():
            return [
                Store(spark, output).read(table).count()
                for table in (ENTRIES, COUNTED, LATEST_RECORDS)
            ]

        tables = {
            "pageview": [pageview("a")],
            "execution_states": [make_state(1, "e1", "RUNNING")],
        }
        root = make_lake(**tables)
        first_result = values(job(spark, root, output=output))
        counts_before = count_stored_rows()
        read_counts, original_of = [], Load.of
        monkeypatch.setattr(
            Load,
            "of",
            lambda load, df, column: read_counts.append(df.count())
            or original_of(load, df, column),
        )
        job(spark, root, output=output)
        assert (
            values(job(spark, write_lake(root, **tables), output=output))
            == first_result
        )
        assert (read_counts, count_stored_rows()) == ([1], counts_before)

    def test_insert_only_load_does_not_rewrite_partition(
        self, spark, make_lake, output
    ):
        root = make_lake(pageview=[pageview("a")])
        files_before = pageview_latest_records(spark, root, output=output).inputFiles()
        write_lake(root, pageview=[pageview("a"), pageview("b")])
        assert set(files_before) < set(
            pageview_latest_records(spark, root, output=output).inputFiles()
        )

    def test_upsert_remerges_only_existing_pageviews(
        self, spark, make_lake, monkeypatch
    ):
        row_counts = []
        original_combine = latest_records._combine
        monkeypatch.setattr(
            latest_records,
            "_combine",
            lambda df: row_counts.append(df.count()) or original_combine(df),
        )
        earlier_rows = [pageview(f"old{i}", day(-1)) for i in range(20)]
        later_rows = [pageview("old0"), *(pageview(f"new{i}") for i in range(30))]
        loads = [Load(end=DAY), Load(start=DAY)]
        assert (
            pageview_latest_records(
                spark, make_lake(pageview=earlier_rows + later_rows), loads=loads
            ).count()
            == 50
        )
        assert row_counts == [20, 31, 2]

    @pytest.mark.parametrize("route", ["broadcast", "shuffle"])
    def test_upsert_handles_edge_cases_and_partition_changes(
        self, spark, make_lake, output, configure, monkeypatch, route
    ):
        if route == "shuffle":
            configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
            monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
            monkeypatch.setattr(skew, "BROADCAST_KEYS", -1)
        null_fields = {"browser_version": None, "path": None, "component_events": None}
        later_rows = [
            pageview("moves", **null_fields),
            pageview("stays", day(1), **null_fields),
            *map(pageview, ("", "same", None)),
        ]
        earlier_rows = [
            pageview("moves", day(-1)),
            pageview("", day(-2), **null_fields),
            pageview(None, day(-1)),
        ]
        root = make_lake(pageview=(later_rows + earlier_rows) * 2)
        files_before = set(
            pageview_latest_records(
                spark, root, loads=[Load(start=DAY)], output=output
            ).inputFiles()
        )
        merged_df = pageview_latest_records(
            spark, root, loads=[Load(start=day(5)), Load()], output=output
        )
        assert_matches_sql(merged_df, pageview_latest_records, root)
        first_dates = values(
            Store(spark, output).read(LATEST_RECORDS), "page_view_id", "first_date"
        )
        assert first_dates == [
            ("", day(-2)),
            ("moves", day(-1)),
            ("same", DAY),
            ("stays", day(1)),
        ]
        assert [
            Path(file).parent.name
            for file in files_before & set(merged_df.inputFiles())
        ] == [f"first_date={day(1)}"]

    def test_interrupted_load_preserves_previous_table_version(
        self, spark, make_lake, output
    ):
        def merge_then_fail(tables, df):
            merge_views(tables, df)
            raise InterruptedError

        store = Store(spark, output)
        pageviews_df = Lake(
            spark, make_lake(pageview=[pageview("a"), pageview("b")])
        ).pageviews
        store.commit(merge_views, pageviews_df.filter("page_view_id = 'a'"), "first")
        with pytest.raises(InterruptedError):
            store.commit(merge_then_fail, pageviews_df, "second")
        assert values(store.read(EVENT_COUNTS), "impressions") == [(1,)]
        store.commit(merge_views, pageviews_df, "second")
        assert values(store.read(EVENT_COUNTS), "impressions") == [(2,)]

        superseded_dirs = store.superseded()
        assert sorted(Path(directory).parent.name for directory in superseded_dirs) == [
            COUNTED.name,
            *[EVENT_COUNTS.name] * 2,
        ]
        active_files = (
            store.read(COUNTED).inputFiles() + store.read(EVENT_COUNTS).inputFiles()
        )
        assert not [
            directory
            for directory in superseded_dirs
            for file in active_files
            if directory in file
        ]

    def test_concurrent_commit_raises_conflict(self, spark, output):
        store = Store(spark, output)
        empty_df = spark.range(0)
        with pytest.raises(FileExistsError):
            store.commit(lambda *_: store.commit(Mock(), empty_df), empty_df)


def test_reads_tables_from_catalog(spark, odd_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    spark.sql("CREATE DATABASE clean")
    Lake(spark, odd_root).full_pageviews.write.saveAsTable("clean.pageview")
    for job in (builtin_monitor_counts, incremental_counts_merge):
        assert_matches_sql(job(spark, "catalog:clean"), job, odd_root)
    scanned_fields = get_scanned_fields(
        get_physical_plan(builtin_monitor_counts(spark, "catalog:clean"))
    )
    assert {"name", "type"} <= scanned_fields and not {"variant", "id"} & scanned_fields


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    existing_path = create_scratch_path(spark, "earlier")
    with scratch_scope():
        with scratch_scope():
            inner_path = create_scratch_path(spark, "inner")
            result_path = create_scratch_dir(spark, "result", outlast=True).path
        assert (Path(inner_path).exists(), Path(result_path).exists()) == (False, True)
    assert (Path(result_path).exists(), Path(existing_path).exists()) == (False, True)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_path(cluster_session, "trial")
