"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.sources.tables import TRANSACTIONS
from tests.builders import make_transaction, values, write_tables


@pytest.fixture
def inbox(tmp_path):
    return write_tables(
        tmp_path / "inbox",
        pos_transactions=[make_transaction("2022-01-04", 1, 1, 2.0, 5)],
    )


@pytest.mark.parametrize(
    "command",
    [
        "validate",
        "prepare --outlier-week 2022-03-07",
        "forecast --legacy --model {data}/model_nodes.parquet --exported-name candidate",
        "cycle --week 2022-12-05 --state {tmp}/state --model {data}/model_nodes.parquet --exported-name current",
        "query forecast_run_counts",
    ],
)
def test_batch_command_writes_output(spark, odd_data, tmp_path, command):
    args = f"{command} --data {{data}} --output {{tmp}}/out".format(
        data=odd_data, tmp=tmp_path
    )
    assert cli.main(args.split()) == 0
    assert pq.read_table(tmp_path / "out").num_rows > 0


def test_invalid_option_is_reported_without_stack_trace(
    spark, odd_data, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "prepare",
                "--data",
                odd_data,
                "--output",
                str(tmp_path),
                "--outlier-week",
                "2022-09-11",
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == "shelfcast: outlier_week must be a Monday, but 2022-09-11 is a Sunday\n"
    )


@pytest.mark.parametrize("name", cli.STREAM_FACTORIES)
def test_stream_processes_available_data_and_terminates(
    spark, odd_data, inbox, tmp_path, name
):
    assert (
        cli.main(
            [
                "stream",
                name,
                "--data",
                odd_data,
                "--inbox",
                inbox,
                "--folder",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert any(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "out").rglob("part-*.parquet")
    )
    assert not spark.streams.active


@pytest.mark.parametrize("output", ["lines", "lines/", "lines/inner", "other/../lines"])
def test_rejects_output_path_overlapping_input(
    spark, odd_data, tmp_path, capsys, output
):
    TRANSACTIONS.load(spark, odd_data).write.parquet(f"{tmp_path}/lines")
    paths_before = sorted(tmp_path.rglob("*"))
    command = f"prepare --data {odd_data} --transactions {tmp_path}/lines --output {tmp_path}/{output}"
    assert cli.main(command.split()) == 1
    assert "overlaps the input" in capsys.readouterr().err
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_train_forecast_and_export_use_same_feature_list(spark, odd_data, tmp_path):
    common_args = f"--data {odd_data} --model {tmp_path}/model"
    assert (
        cli.main(
            f"train {common_args} --trials 1 --trees 1 --features roll_max_5 lag_2".split()
        )
        == 0
    )
    assert cli.main(f"forecast {common_args} --output {tmp_path}/out".split()) == 0
    assert pq.read_table(tmp_path / "out").num_rows > 0
    assert cli.main(f"export {common_args} --output {tmp_path}/nodes".split()) == 0
    assert (
        {None}
        < set(pq.read_table(tmp_path / "nodes")["split_feature"].to_pylist())
        <= {None, "roll_max_5", "lag_2"}
    )
