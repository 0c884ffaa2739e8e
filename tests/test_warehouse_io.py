"""Versioned table writes: a failed write leaves the previous version readable; the fact round-trips."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillwright.sources import warehouse
from tillwright.sources.warehouse import current_version, read_table, split_large_methods, write_fact, write_table


def test_rewrite_replaces_and_failed_write_keeps_previous(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        write_table(failing, path)
    assert sorted(r[0] for r in read_table(spark, path).collect()) == [0, 1, 2, 3, 4]


def test_fact_written_by_year_round_trips(spark, tmp_path):
    rows = [(f"T{i}", 20220101 + (i % 3) * 10000, f"S{i % 2}", f"P{i % 5}") for i in range(30)] + [("TN", None, "S0", "P0")]
    fact = spark.createDataFrame(rows, "transaction_id string, date_key int, store_id string, product_id string")
    path = str(tmp_path / "fact")
    version = write_fact(fact, path)
    years = sorted(d for d in os.listdir(version) if d.startswith("order_year="))
    assert years == ["order_year=2022", "order_year=2023", "order_year=2024", "order_year=__HIVE_DEFAULT_PARTITION__"]
    back = read_table(spark, path).drop("order_year")
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_fact_files_are_in_date_order(spark, tmp_path):
    rows = [(f"T{i:04d}", 20220101 + (i % 4) * 10000 + i * 7 % 28, f"S{i % 3}", f"P{i % 5}") for i in range(800)]
    fact = spark.createDataFrame(rows, "transaction_id string, date_key int, store_id string, product_id string")
    version = write_fact(fact, str(tmp_path / "fact"))
    for folder, _, names in os.walk(version):
        for name in names:
            if name.endswith(".parquet"):
                days = pq.ParquetFile(os.path.join(folder, name)).read(columns=["date_key"])["date_key"].to_pylist()
                assert days == sorted(days)


def test_the_fact_is_sorted_in_slices_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_SORT_ROWS", 100)
    rows = [(f"T{i:04d}", 20220101 + i % 28, f"S{i % 3}", f"P{i % 5}") for i in range(2000)]
    fact = spark.createDataFrame(rows, "transaction_id string, date_key int, store_id string, product_id string")
    version = write_fact(fact, str(tmp_path / "fact"))
    sizes = [
        pq.ParquetFile(os.path.join(folder, name)).metadata.num_rows
        for folder, _, names in os.walk(version)
        for name in names
        if name.endswith(".parquet")
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 200


def test_versions_switch_in_order(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    for n in range(1, 12):
        version = write_table(spark.range(n, n + 1), path)
    assert current_version(spark, path) == version
    assert [r[0] for r in read_table(spark, path).collect()] == [11]


def test_a_session_keeps_its_own_limit_for_methods(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    try:
        for own, after in (("65535", "8000"), ("20000", "20000")):
            spark.conf.set(name, own)
            split_large_methods(spark)
            assert spark.conf.get(name) == after
    finally:
        spark.conf.set(name, before)
