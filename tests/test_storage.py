from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallylake.functions.periods import MonthRange
from tallylake.schema import fields
from tallylake.sources import upserts
from tallylake.sources.catalog import publish_table
from tallylake.sources.mixed_files import group_paths_by_schema, scan_raw_parquet
from tallylake.sources.months import MonthlyTable
from tallylake.storage import get_shared_folder
from tests.tables import create_df, values

APRIL, MAY, JUNE = (date(2021, month, 1) for month in (4, 5, 6))
QUARTER = MonthRange(APRIL, JUNE)


def _inject_failure(df, column):
    return df.filter(f"raise_error(concat('stopped at ', {column})) IS NULL")


def test_replacing_months_leaves_other_partitions_untouched(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(
        create_df(spark, "month date, run int", [(APRIL, 1), (MAY, 1), (JUNE, 1)]),
        QUARTER,
    )
    april_files = table.read(MonthRange(APRIL, APRIL)).inputFiles()
    table.replace(
        create_df(spark, "month date, run int", [(APRIL, 2), (JUNE, 2)]),
        MonthRange(MAY, JUNE),
    )

    assert values(table.read(QUARTER), "month", "run") == [(APRIL, 1), (JUNE, 2)]
    assert table.read(MonthRange(APRIL, APRIL)).inputFiles() == april_files
    assert {Path(file).parent.name for file in april_files} == {"month=2021-04"}


def test_backfill_limits_files_per_month_regardless_of_task_count(spark, tmp_path):
    session = spark.newSession()
    year = MonthRange(date(2020, 1, 1), date(2020, 12, 1))
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 2400, numPartitions=16).selectExpr(
        "id", f"{year.start_of('int(id % 12)')} AS month"
    )
    table = MonthlyTable(session, str(tmp_path))
    table.replace(df, year)
    assert (
        table.read(year).count() == 2400
        and 12 < len(table.read(year).inputFiles()) <= 24
    )


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    df = create_df(spark, "month date, run int", [(MAY, 1)])
    table.replace(df, QUARTER)
    with pytest.raises(Exception, match="stopped"):
        table.replace(_inject_failure(df.repartition(2), "run"), QUARTER)
    assert values(table.read(QUARTER), "run") == [1]


def test_republishing_discovers_new_partitions_and_columns(spark, lake):
    lake.reports.replace(
        create_df(spark, "month date, old int", [(MAY, 1)]), MonthRange(MAY, MAY)
    )
    lake.publish("report", lake.reports.path, partitioned=True)
    assert values(lake.published("report"), "old") == [1]
    lake.reports.replace(
        create_df(spark, "month date, old int, new int", [(JUNE, 2, 3)]),
        MonthRange(JUNE, JUNE),
    )
    for _ in range(2):
        lake.publish("report", lake.reports.path, partitioned=True)
        assert values(lake.published("report"), "month", "old", "new") == [
            ("2021-05", 1, None),
            ("2021-06", 2, 3),
        ]


def test_publish_rejects_table_name_registered_at_another_location(
    spark, lake, tmp_path
):
    spark.range(1).write.parquet(lake.latest_path("first"))
    lake.publish("taken", lake.latest_path("first"))
    with pytest.raises(ValueError, match="already stands for"):
        publish_table(spark, f"{lake.database}.taken", str(tmp_path))


def test_files_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    rows_by_schema = {
        "entity string, amount double, flag double": ("007", 5.0, 1.0),
        "entity string, amount bigint, flag boolean, plans string": (
            "007",
            2**60 + 1,
            False,
            "pro",
        ),
        "entity string, amount string, flag string, plans array<string>": (
            "a b%",
            "7.0",
            "True",
            ["x"],
        ),
    }
    for schema_ddl, row in rows_by_schema.items():
        create_df(spark, schema_ddl, [row]).write.mode("append").partitionBy(
            "entity"
        ).parquet(str(tmp_path))
    columns = fields("entity string, amount bigint, flag boolean, plans string")
    assert values(scan_raw_parquet(spark, str(tmp_path), columns), *columns) == [
        ("007", 2**60 + 1, False, "pro"),
        ("007", 5, True, None),
        ("a b%", 7, True, '["x"]'),
    ]


def test_files_are_listed_individually_only_for_mixed_schema_partitions(
    spark, tmp_path
):
    spark.range(0, 6, numPartitions=3).write.parquet(str(tmp_path / "entity=uniform"))
    for data_type in ("bigint", "double"):
        create_df(spark, f"id {data_type}", [(1,)]).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "entity=mixed"))
    paths = [
        Path(path)
        for group in group_paths_by_schema(spark, str(tmp_path))
        for path in group
    ]
    assert sorted(path.parent.name if path.suffix else path.name for path in paths) == [
        "entity=mixed",
        "entity=mixed",
        "entity=uniform",
    ]
    assert (
        scan_raw_parquet(
            spark, str(tmp_path), fields("entity string, id bigint")
        ).count()
        == 8
    )


def test_log_stays_readable_after_failed_rewrite(spark, lake):
    log = lake.raw_log("notes", fields("entity string, id string"))
    log.append(
        create_df(spark, "entity string, id string", [("eu", "a"), ("", "b")]), 1
    )
    with pytest.raises(Exception, match="stopped"):
        log.rewrite(_inject_failure(log.read(), "id"))
    assert values(log.read(), "entity", "id") == [("", "b"), ("eu", "a")]
    log.rewrite(log.read().filter("id = 'a'"))
    assert values(log.read(), "id") == ["a"]


def test_upsert_table_matches_dict_model_across_full_copies(spark, lake, monkeypatch):
    monkeypatch.setattr(upserts, "VERSIONS_PER_FULL_COPY", 3)
    table = lake.live_table("model", fields("key int, value int"), ["key"])
    rng = random.Random(0)
    expected_states = [{}]
    for version in range(1, 8):
        changes = {
            key: rng.choice([0, 1, 2]) for key in rng.sample([None, *range(7)], 4)
        }
        table.upsert(
            create_df(spark, "key int, value int", changes.items()),
            version,
            remove_where="value = 0",
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value
            }
        )
        assert dict(table.written_in(version).collect()) == {
            key: value for key, value in changes.items() if value
        }

    table.upsert(create_df(spark, "key int, value int", [(1, 99)]), 7)
    assert [
        dict(table.read(version).collect()) for version in range(8)
    ] == expected_states
    for value in (1, 2):
        lookup_df = create_df(spark, "value int", [(value,)])
        actual = dict(table.read_at_least(6, lookup_df).collect()).items()
        assert (
            {(key, value) for key in range(7) if expected_states[6].get(key) == value}
            <= actual
            <= expected_states[6].items()
        )
    with pytest.raises(ValueError, match="matched by"):
        table.read(matching=lookup_df)
    for out_of_order_version in (1, 9):
        with pytest.raises(ValueError, match="cannot follow"):
            table.upsert(table.read(), out_of_order_version)


def test_only_first_of_two_concurrent_jobs_commits(lake):
    commit_log = lake.landing_ledger
    first_batch = commit_log.next_batch("pages")
    second_batch = commit_log.next_batch("stream")
    commit_log.commit(first_batch)
    with pytest.raises(RuntimeError, match="another job"):
        commit_log.commit(second_batch)
    assert (commit_log.committed(), commit_log.next_batch("stream")) == (
        [first_batch],
        "2-stream",
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
