"""Versions of tables, and the flight table that merges deliveries when it is read."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from flightlake.plans import flight_jobs
from flightlake.sources.versions import Marks, current_folder, replace_table


def test_a_number_is_taken_once(spark, tmp_path):
    marks = Marks(spark, f"{tmp_path}/marks")
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda n: marks.append({"job": n}), range(24)))
    assert sorted(numbers) == list(range(1, 25)) == marks.numbers()
    assert {marks.read(n)["job"] for n in numbers} == set(range(24))
    assert not marks.create(3, {})


def test_readers_keep_the_old_version_while_a_write_fails(spark, tmp_path):
    table = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        current_folder(spark, table)
    replace_table(spark, table, lambda folder: spark.range(3).write.parquet(folder))

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_table(spark, table, stopped)
    open(f"{table}/versions/000000000009", "w").close()  # a mark whose writer was killed
    assert spark.read.parquet(current_folder(spark, table)).count() == 3
    replace_table(spark, table, lambda folder: spark.range(5).write.parquet(folder))
    assert spark.read.parquet(current_folder(spark, table)).count() == 5


def test_last_version_holds_the_merged_flights(spark, small_dir):
    last = flight_jobs.flight_table_versions(spark, small_dir).orderBy(F.desc("version")).first()
    merged = flight_jobs.merge_flight_loads(spark, small_dir)
    assert (last.flights, last.delayed) == (merged.count(), merged.where("is_delayed = 1").count())
