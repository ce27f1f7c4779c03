"""Test the command-line interface."""

import pytest

from regulars import cli
from tests.samples import make_worked_example, write_tables


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(tmp_path / "in", **make_worked_example())


def test_passes_options_to_job(spark, folder, tmp_path):
    options = "--city-id all --active-days 29 --week 2024-03-04 --save".split()
    cli.main(["brand_lapse", folder, f"{tmp_path}/out", *options, f"{tmp_path}/result"])
    for output_path in ("result", "out/brand_lapse"):
        rows = spark.read.parquet(f"{tmp_path}/{output_path}").collect()
        assert {row.brand: row.pending_customers for row in rows} == {
            "Alpha": 2,
            None: 1,
        }


def test_prints_result_when_not_saved(folder, capsys):
    cli.main(["winback_targets", folder, "--per-brand", "1"])
    assert "Alpha" in capsys.readouterr().out


def test_invalid_option_exits_with_error_message(folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["customer_lapse", folder, "--week", "2024-03-05"])
    assert "is a Tuesday" in capsys.readouterr().err
