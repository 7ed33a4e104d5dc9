"""Loading real monthly files, and reports over what a warehouse stores. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.test_loading import state
from tripline.__main__ import main
from tripline.plans.monthly import file_outcomes, load_month, load_months, month_files
from tripline.plans.warehouse import Warehouse
from tripline.schemas import REQUIRED_SOURCE_COLUMNS

TIMES = {"tpep_pickup_datetime": dt.datetime(2024, 1, 5, 8), "tpep_dropoff_datetime": dt.datetime(2024, 1, 5, 8, 10)}


def write_file(folder, name: str, rows: int, columns: list[str]) -> None:
    """One landed file: ten-minute trips of one mile, with the given column names."""
    value = lambda c: TIMES.get(c, "N" if c == "store_and_fwd_flag" else 1)
    arrays = [pa.array([value(c)] * rows, pa.timestamp("us") if c in TIMES else None) for c in columns]
    pq.write_table(pa.Table.from_arrays(arrays, names=columns), folder / f"yellow_tripdata_{name}.parquet")


def test_a_month_loads_up_to_the_file_that_drifted(spark, tmp_path):
    good = list(REQUIRED_SOURCE_COLUMNS)
    old = ["airport_fee" if c == "Airport_fee" else c for c in good]
    write_file(tmp_path, "2024-01_000", 3, good)
    write_file(tmp_path, "2024-01_001", 2, [*old, "unknown"])
    write_file(tmp_path, "2024-01_002", 4, [*good, "airport_fee"])
    write_file(tmp_path, "2024-01_003", 5, good)
    write_file(tmp_path, "2024-02", 1, good)
    wh = Warehouse.fresh(spark, "test")
    folder = str(tmp_path)
    first, second, third, fourth = (f"yellow_tripdata_2024-01_00{i}.parquet" for i in range(4))

    out = load_month(wh, folder, "2024-01")
    assert out.loaded == [first, second] and out.not_attempted == [fourth]
    assert "Airport_fee" in out.failed[third]
    assert state(wh) == {first: ("completed", 3, 3, 3), second: ("completed", 2, 2, 2)}
    assert wh.raw().where("airport_fee = 1").count() == 5

    assert load_month(wh, folder, "2024-02").loaded == ["yellow_tripdata_2024-02.parquet"]
    again = load_month(wh, folder, "2024-01")
    assert again.loaded == [] and wh.raw().count() == 6


def test_chosen_months_from_the_command_line(spark, tmp_path, capfd):
    good = list(REQUIRED_SOURCE_COLUMNS)
    for name, columns in {"2024-01": good, "2024-02_000": good[1:], "2024-02_001": good, "2024-03": good}.items():
        write_file(tmp_path, name, 2, columns)
    root = f"{Warehouse.fresh(spark, 'test').root}-cli"
    run = lambda *more: main(["load", str(tmp_path), root, "--namespace", "cli", "--months", *more])
    assert run("2024-03", "2024-01") == 0
    assert run("2024-03", "2024-02", "2024-01", "--force") == 1
    names = {m: f"yellow_tripdata_{m}.parquet" for m in ("2024-01", "2024-03")}
    wh = Warehouse(spark, root, namespace="cli")
    assert state(wh) == {f: ("completed", 2, 2, 2) for f in names.values()}
    assert main(["stored-reports", root, "hourly_profile", "--namespace", "cli"]) == 0
    assert "hourly_profile" in capfd.readouterr().out
    apart = load_months(wh, str(tmp_path), ["2024-02", "2024-01"], apart=True)
    assert apart.tried == ["yellow_tripdata_2024-02_000.parquet", names["2024-01"]]
    assert [tuple(r) for r in file_outcomes(spark, apart).collect()] == [(1, apart.tried[0], "failed", None), (2, apart.tried[1], "skipped", 0)]


def test_months_without_files_and_odd_month_names(spark, tmp_path):
    write_file(tmp_path, "2024-01", 1, list(REQUIRED_SOURCE_COLUMNS))
    assert load_month(Warehouse.fresh(spark, "test"), str(tmp_path), "2023-12").loaded == []
    with pytest.raises(ValueError):
        month_files(spark, str(tmp_path), "2024-*")
