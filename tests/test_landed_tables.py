"""Tables stored as folders, rejected rows, and searches without reference rows."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.neighbors import knn
from eventlens.plans import run
from helpers import sf_dir


def test_no_neighbours_without_reference_rows(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0])], "id long, v array<double>")
    found = knn(rows, rows.limit(0), 3, "v", ["id"], ["id"])
    assert found.columns == ["id", "ref_id", "distance", "rank"] and found.count() == 0


@pytest.mark.parametrize("job, table, column", [("all_host_activity", "host_log", "LogHost"), ("playbook_activity", "playbook_capture", "EventTime")])
def test_jobs_write_their_rejects(spark, tmp_path, job, table, column):
    folder = sf_dir("odd")
    run.JOBS[job](spark, folder, str(tmp_path))
    source = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    assert spark.read.parquet(str(tmp_path / "rejects")).count() >= source.where(F.col(column).isNull()).count() > 0
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
