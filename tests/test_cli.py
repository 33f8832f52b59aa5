import datetime

import pytest

from farehouse import cli
from farehouse.feeds import YELLOW, Month
from tests.support import raw_line, collect_sorted


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("2020", 2020),
        ("[1, 2]", [1, 2]),
        ("true", True),
        ("green", "green"),
        ("s3a://bucket/in box", "s3a://bucket/in box"),
        ("2020-07-01", datetime.date(2020, 7, 1)),
    ],
)
def test_parse_setting_infers_value_type(text, value):
    assert cli.parse_setting(f"name={text}") == ("name", value)


def test_help_lists_every_job():
    assert set(cli.find_jobs()) <= set(cli.build_parser().format_help().split())


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_zones_per_month", "data", "tops=1"])
    assert "'tops'" in capsys.readouterr().err


def test_report_reads_warehouse_written_by_previous_command(spark, make_data, tmp_path):
    data_dir = make_data(yellow_feed=[raw_line(YELLOW, Month(2020, 3))])
    root = tmp_path / "root"
    output_path = str(tmp_path / "report")
    assert (
        cli.main(
            ["feeds_to_revenue_mart", data_dir, f"--root={root}", "--namespace=prod"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "top_zones_per_month",
                str(root / "prod"),
                "top=1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(output_path), "revenue_zone", "revenue"
    ) == [("Old Market", 10.0)]
