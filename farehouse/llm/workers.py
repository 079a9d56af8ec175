"""Run numpy code on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import functools
import io
import os
import sys
import zipfile
from collections.abc import Callable, Iterator
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Processing text in numpy takes about 30x its size, so Spark's default batch would exhaust a small worker's memory.
_BATCH_BYTES = 2 << 20
_PACKAGE = Path(__file__).parent.parent


@functools.cache
def _broadcast_package(sc: SparkContext) -> Broadcast[bytes]:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_path in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                source_path.relative_to(_PACKAGE.parent).as_posix(),
                source_path.read_bytes(),
            )
    return sc.broadcast(buffer.getvalue())


def broadcast_function(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast `func` and return a wrapper that workers can call even without this package installed.

    Any model bound to `func` is broadcast with it, so the model's size must not depend on the data. Workers
    reuse the function and its cached state across the tasks of a stage. Also limits the session's Arrow
    batches to 2 MB, or to one row if that is larger.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    package_name = _PACKAGE.name
    package_broadcast = _broadcast_package(spark.sparkContext)
    func_broadcast = spark.sparkContext.broadcast(func)

    def wrapper(*args):
        # `addPyFile` does not reach the workers when the session uses artifact isolation, which is the default.
        if find_spec(package_name) is None:
            temp_path = Path(SparkFiles.get(f"{package_name}-{os.getpid()}"))
            temp_path.write_bytes(package_broadcast.value)
            sys.path.append(
                str(temp_path.replace(SparkFiles.get(f"{package_name}-sources.zip")))
            )
        return func_broadcast.value(*args)

    return wrapper


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` via `broadcast_function`, with one Arrow array per argument."""
    worker_func = broadcast_function(spark, func)

    def call(*arrays: pa.Array) -> pa.Array:
        return worker_func(*arrays)

    # Mark as nondeterministic so the optimizer does not evaluate the UDF once for a filter and again for the output.
    return F.arrow_udf(call, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping it to the workers via `broadcast_function`."""
    worker_func = broadcast_function(df.sparkSession, func)
    return df.mapInArrow(lambda batches: worker_func(batches), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
