"""Finished work is reused only when it is complete and made from the same input."""

import os
import shutil

from shelfwise.sources.writers import finished_table, input_state, write_once


def test_only_complete_tables_are_reused(spark, tmp_path):
    path, schema = str(tmp_path / "state"), "n long"
    numbers = lambda stop: spark.range(stop).withColumnRenamed("id", "n").repartition(3)
    assert finished_table(spark, path, schema) is None
    first = write_once(numbers(90), path)
    assert write_once(numbers(5), path).inputFiles() == first.inputFiles()
    # A copy that this test makes loses a file, as after a partial clean-up.
    damaged = str(tmp_path / "damaged")
    shutil.copytree(path, damaged)
    folder = next(name for name in os.listdir(damaged) if name != "finished")
    part = next(name for name in sorted(os.listdir(f"{damaged}/{folder}")) if name.startswith("part-"))
    os.remove(f"{damaged}/{folder}/{part}")
    assert write_once(numbers(7), damaged).count() == 7


def test_input_state_follows_the_files(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/t.parquet")
    before = input_state(spark, f"{tmp_path}/t.parquet")
    assert before == input_state(spark, f"{tmp_path}/t.parquet")
    spark.range(9).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert before != input_state(spark, f"{tmp_path}/t.parquet")
