import inspect
from datetime import date

import pytest

from skyledger import cli
from skyledger.reporting import REPORTS
from skyledger.schemas import RAW_HOURS
from skyledger.sources.dataset import table_path
from skyledger.streaming.conditions import LatestConditionsFeed
from skyledger.warehouse import Warehouse
from tests.builders import (
    make_df,
    make_history_body,
    hour,
    make_poll,
    make_poll_body,
    make_raw_row,
    make_response,
    values,
    write_dataset,
)


@pytest.fixture
def dataset(tmp_path):
    responses = [
        make_response(n, date(2024, 4, n), make_history_body(hour(temp_c=n)))
        for n in (10, 11)
    ]
    polls = [make_poll(1, make_poll_body())]
    return write_dataset(tmp_path, history_responses=responses, current_responses=polls)


def test_report_command_writes_warehouse_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("raw.hours").replace(
        make_df(spark, RAW_HOURS, [make_raw_row(), make_raw_row()])
    )
    report_args = ["--report", "daily_place_summary", "--source", "raw.hours"]
    cli.main(["report", "--warehouse", str(tmp_path), *report_args])
    assert values(
        warehouse.table("reports.daily_place_summary").read(), "readings"
    ) == [1]


def test_required_report_parameters_match_cli_input_names():
    input_names = {"raw", "stored_polls", "responses", "deliveries", "watch_list"}
    for report in REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        assert {p.name for p in parameters if p.default is p.empty} <= input_names


def test_stream_command_processes_available_data(spark, dataset, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    polls_glob = f"{dataset}/current_*.parquet"
    cli.main(
        [
            "stream",
            "--warehouse",
            warehouse_dir,
            "--feed",
            "latest-conditions",
            "--responses",
            polls_glob,
        ]
    )
    assert values(
        LatestConditionsFeed(Warehouse(spark, warehouse_dir)).read(), "poll_id"
    ) == [1]


def test_query_command_writes_result(spark, dataset, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "--name",
            "fetch_health",
            "--data-dir",
            dataset,
            "--output",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "feed", "calls") == [
        ("current", 1),
        ("history", 2),
    ]


def test_poll_command_requires_service_key_env_var(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.delenv(cli.SERVICE_KEY_VARIABLE, raising=False)
    watch_list_path = table_path(dataset, "watch_list")
    service_args = [
        "--service-url",
        "https://weather.invalid",
        "--watch-list",
        watch_list_path,
    ]
    with pytest.raises(SystemExit, match=cli.SERVICE_KEY_VARIABLE):
        cli.main(["poll", "--warehouse", str(tmp_path), *service_args])
