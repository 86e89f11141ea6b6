"""Reshaping helpers, file sources and the catalog inventory."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from marginlake.sources import files


def test_available_paths_and_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("d", T.DateType())])
    df = spark.createDataFrame([(1, None)], schema)
    files.write_csv(df, os.path.join(folder, "one"))
    back = files.read_csv(spark, os.path.join(folder, "one"), schema)
    assert back.collect() == df.collect()
    missing = os.path.join(folder, "missing")
    got = files.read_available(spark, [missing, os.path.join(folder, "one")], schema, fmt="csv",
                               options={"header": True})
    assert got.count() == 1
    with pytest.raises(FileNotFoundError):
        files.read_available(spark, [missing], schema, fmt="csv")


def test_load_once_refuses_second_load(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="once-"), "facts")
    df = spark.createDataFrame([(1,)], "x int")
    assert files.append_once(df, target) == 1
    with pytest.raises(RuntimeError):
        files.append_once(df, target)
