from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallylake.cli import main
from tallylake.queries.registry import get_all_queries, load_expected_sql
from tallylake.sources.folder import INPUT_TABLES
from tallylake.sources.lake import Lake
from tallylake.streaming.current import latest_state_table
from tests.comparison import assert_same_rows, run_sql
from tests.tables import create_arrow_table, parse_timestamp, make_subscription, values


def test_end_to_end_from_import_to_report(spark, data_root, tmp_path, capsys):
    data_dir = f"{data_root}/sf0.001"
    lake_dir = str(tmp_path / "lake")
    out_dir = str(tmp_path / "out")
    lake_args = [
        "--lake",
        lake_dir,
        "--database",
        "cli",
        "--field",
        "subscriptions.cf_channel=string",
        "--shipping-and-dues",
    ]
    main(["import", *lake_args, "--data", data_dir], spark)
    main(
        [
            "query",
            "daily_mrr",
            "--data",
            lake_dir,
            "--month",
            "2020-01",
            "--through",
            "2021-09",
            "--out",
            out_dir,
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(out_dir), run_sql(data_dir, load_expected_sql("daily_mrr"))
    )

    main(["refresh", *lake_args, "--data", data_dir], spark)
    expected = run_sql(
        data_dir,
        f"SELECT entity, id FROM ({load_expected_sql('daily_refresh')}) WHERE kind = 'subscription'",
    )
    assert_same_rows(
        spark.table("cli.latest_subscriptions").select("entity", "id"), expected
    )
    assert not spark.table("cli.latest_shipping_address").isEmpty()

    main(["purge", *lake_args], spark)
    main(
        [
            "close",
            *lake_args,
            "--month",
            "2021-12",
            "--rate",
            "EUR=1",
            "--carry",
            "cf_channel",
        ],
        spark,
    )
    assert "arr_excl_discount" in capsys.readouterr().out
    assert (
        not spark.table("cli.monthly_processed")
        .filter("cf_channel IS NOT NULL AND rate = 1")
        .isEmpty()
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(get_all_queries())
        and "None" not in descriptions.values()
    )


def test_query_rejects_unsupported_month_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not take a month"):
        main(
            ["query", "plan_changes", "--data", str(tmp_path), "--month", "2021-06"],
            spark,
        )


def test_stream_resumes_from_checkpoint(spark, tmp_path):
    log_dir = tmp_path / "data" / "subscription_log.parquet"
    log_dir.mkdir(parents=True)
    for day in ("2021-01-02", "2021-01-01"):
        pq.write_table(
            create_arrow_table(
                INPUT_TABLES["subscription_log"], [make_subscription("s", day)]
            ),
            log_dir / f"{day}.parquet",
        )
        main(
            [
                "stream",
                "latest_state",
                "--lake",
                str(tmp_path / "lake"),
                "--data",
                str(log_dir.parent),
            ],
            spark,
        )
    state_table = latest_state_table(Lake(spark, str(tmp_path / "lake")))
    assert (state_table.version(), values(state_table.read(), "updated_at")) == (
        2,
        [parse_timestamp("2021-01-02")],
    )
