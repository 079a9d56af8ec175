"""Least-squares effects of two crossed, high-cardinality factors, each with one level per person.

Spark ML would hold every coefficient on a single machine; here they stay distributed in a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.scratch import IterationCheckpoint


def _line_search(state: DataFrame) -> tuple[float, float, float]:
    """Return the optimal step size along the search direction and the scaled squared residual before and after."""
    error, curvature, cross_term, response_sq_norm = state.selectExpr(
        "sum(residual * residual / scale)",
        "sum(direction * response)",
        "sum(residual * response / scale)",
        "sum(response * response / scale)",
    ).first()
    if not error:
        return 0.0, 0.0, 0.0
    step_size = error / curvature
    return (
        step_size,
        error,
        error - 2 * step_size * cross_term + step_size**2 * response_sq_norm,
    )


def fit_crossed_effects(
    cells: DataFrame,
    factor: str,
    nuisance: str,
    penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Estimate the `effect` of each level of `factor`, controlling for `nuisance`.

    `cells` is a materialized DataFrame with one row per observed pair of levels, holding the `count`
    and `sum` of its observations. The effects minimise the squared error of the model "observation =
    factor effect + nuisance effect" plus an L2 term, `penalty` times the squared effects.

    Given the `factor` effects, the `nuisance` effects are shrunken means and can be eliminated.
    The reduced system is solved by preconditioned conjugate gradients, which, unlike alternating
    updates of the two factors, converges quickly even if a few levels hold most of the observations.
    """
    hot_keys = {key: find_hot_keys(cells, [key]) for key in (factor, nuisance)}

    def compute_residuals(cell_sums: DataFrame) -> DataFrame:
        """Return each level's residual sum (`rest`) after subtracting the optimal nuisance effects."""
        means = cell_sums.groupBy(nuisance).agg(
            (F.sum("sum") / (F.sum("count") + penalty)).alias("mean")
        )
        return (
            lookup(cell_sums, means, [nuisance], hot_keys[nuisance])
            .groupBy(factor)
            .agg(
                F.sum(F.expr("sum - count * mean")).alias("rest"),
                (F.sum("count") + penalty).alias("scale"),
            )
        )

    def with_response(state: DataFrame) -> DataFrame:
        """Add `response`, the decrease in each level's residual for a unit step along `direction`."""
        joined = lookup(
            cells, state.select(factor, "direction"), [factor], hot_keys[factor]
        )
        residuals = compute_residuals(
            joined.withColumn("sum", F.col("count") * F.col("direction"))
        )
        return state.join(residuals, factor).withColumn(
            "response", F.col("rest") + penalty * F.col("direction")
        )

    checkpoint = IterationCheckpoint()
    state = checkpoint.store(compute_residuals(cells)).selectExpr(
        factor, "0D AS effect", "rest AS residual", "rest / scale AS direction"
    )
    while True:
        state = checkpoint.store(with_response(state))
        step_size, error, next_error = _line_search(state)
        effect = (F.col("effect") + step_size * F.col("direction")).alias("effect")
        if next_error <= penalty * tolerance**2:
            return state.select(factor, effect)
        residual = F.col("residual") - step_size * F.col("response")
        direction = residual / F.col("scale") + next_error / error * F.col("direction")
        state = state.select(
            factor, effect, residual.alias("residual"), direction.alias("direction")
        )
