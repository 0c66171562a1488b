"""Tests for the command-line interface."""

import pandas as pd
import pytest

from flowprep import cli


def options(*argv):
    return cli.get_job_options(cli.build_parser().parse_args(argv))


def test_job_writes_outputs_and_result(spark, odd_tables, tmp_path, output, capsys):
    argv = [
        "cap_classes",
        odd_tables,
        "--cap",
        "2",
        "--output-dir",
        str(output),
        "--result",
        str(tmp_path / "result"),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert pd.read_parquet(output / "flows").label.value_counts().max() == 2
    assert pd.read_parquet(tmp_path / "result").kept.sum() == len(
        pd.read_parquet(output / "flows")
    )
    assert "n_class" in capsys.readouterr().out
