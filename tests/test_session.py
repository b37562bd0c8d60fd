"""Output folders are new per run; stored tables come back as they were."""

from __future__ import annotations

from loglens.session import new_output_folder, source_key, stored


def test_output_folders_are_new_and_keys_stable(spark):
    a, b = new_output_folder(spark, "job"), new_output_folder(spark, "job")
    assert a != b
    assert source_key("/data/x") == source_key("/data/x/") != source_key("/data/y")


def test_stored_tables_come_back_with_their_rows_and_types(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "n int, s string")
    back = stored(rows, "test")
    assert back.schema == rows.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
