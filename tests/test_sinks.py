"""The report writer never touches what is already there."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightdeck.sources.sinks import write_delimited


def test_writer_fails_on_an_existing_path(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "name string, n long")
    path = os.path.join(scratch, f"report-{uuid.uuid4().hex}")
    write_delimited(df, path, ",", F.col("name"))
    with pytest.raises(AnalysisException):
        write_delimited(df.where(F.col("n") == 2), path, ",", F.col("name"))
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert text.splitlines() == ["a,1", "b,2"]
