"""Shared training utilities: the time-based train/test split, common features and model persistence."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import ClusteringSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.sources.warehouse import TableSpec, Warehouse

# No trip exceeds half the Earth's circumference; the cap prevents numeric overflow.
_MAX_DISTANCE_KM = 20_000.0
# Solvers normally converge well before this limit. `store_model` records when one does not.
MAX_ITERATIONS = 300

_log = logging.getLogger(__name__)


def metrics_table(model_name: str) -> TableSpec:
    """Return the spec of the table that holds the test metrics of a model's latest fit."""
    return TableSpec("gold", f"{model_name}_figures")


def split_by_file(latest_day: int | None) -> Column:
    """Label trips whose current version came from the latest file as "test" and the rest as "train".

    This evaluates a model on data newer than its training set, matching how it is used in production.
    """
    return F.when(F.col("file_day") == latest_day, "test").otherwise("train")


def city_key(column: str) -> Column:
    """Normalise a city name for training by trimming and lowercasing it."""
    return F.lower(F.trim(column))


def clip_distance() -> Column:
    return F.least(F.greatest("distance_km", F.lit(0.0)), F.lit(_MAX_DISTANCE_KM))


def round_to_step(value: Column, step: float) -> Column:
    """Round to the nearest multiple of `step`, so that similar rows can be aggregated together."""
    return F.rint(value / step) * step


def store_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a fitted Spark ML model to a new directory; writing its metrics makes it the current version.

    The metrics table's metadata records the solver's `iterations` and whether it `converged`.
    """
    summary = model.stages[-1].summary
    iterations = (
        summary.numIter
        if isinstance(summary, ClusteringSummary)
        else summary.totalIterations
    )
    if not (converged := iterations < MAX_ITERATIONS):
        _log.warning("%s has not converged after %d iterations", name, iterations)
    model_dir = f"models/{name}/{uuid.uuid4().hex}"
    model.save(warehouse.root.path_of(model_dir))
    metadata = {"model": model_dir, "iterations": iterations, "converged": converged}
    warehouse.table(metrics_table(name)).overwrite(metrics, metadata)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(
        warehouse.root.path_of(warehouse.table(metrics_table(name)).notes["model"])
    )
