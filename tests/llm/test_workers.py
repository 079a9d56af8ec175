"""Tests that operators run in a default Spark session whose workers do not have this package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import farehouse

JOB_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from pyspark.sql import SparkSession

from farehouse.llm.simhash import fingerprint_pairs
from farehouse.llm.top_k import top_k_inner_products

# With a new worker for every task, no kind of function can rely on one that ran before it.
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "1", "spark.python.worker.reuse": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
rows = spark.range(1, 3).selectExpr("id AS fingerprint", "id AS vec_id", "array(id) AS embedding")
assert fingerprint_pairs(rows).collect() == [(1, 2, 2)]
assert sorted(top_k_inner_products(rows, rows).collect()) == [(1, 1, 2, 2), (2, 1, 1, 2)]
"""


def test_package_is_shipped_to_workers_in_default_session(tmp_path):
    package_root = Path(farehouse.__file__).resolve().parent.parent
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", JOB_SCRIPT, package_root]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
