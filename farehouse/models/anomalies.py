"""Score every trip for review by combining five anomaly signals.

Higher signal values are more anomalous. A signal's *surprisal* is -log10 of the fraction of trips
with an equal or higher value: 3 means one trip in a thousand. This puts all signals on a common
scale without assuming a distribution. The anomaly score is the sum of the surprisals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import (
    MICROS_PER_MINUTE,
    duration_micros,
    all_not_null,
    is_completed,
)
from farehouse.models.training import clip_distance, city_key, round_to_step
from farehouse.operators.joins import join_null_safe, lookup, lookup_many
from farehouse.operators.quantiles import compute_order_statistics
from farehouse.sources.scratch import materialize

_METRICS = ("fare", "distance", "duration")
SIGNALS = (*_METRICS, "corrections", "pairing")

# Signals are quantized to integer levels on a log scale, about 2.5% apart.
_LEVELS_PER_LOG_UNIT = 40
# Signal value assigned to an invalid metric, such as a negative distance.
_INVALID_SENTINEL = 1e300
# Lower bound on a peer group's log-scale spread, so small deviations are not inflated in low-variance groups.
_MIN_SPREAD = 0.05
# Pseudo-count that shrinks a peer group's statistics towards those of its parent group.
_PRIOR_TRIP_COUNT = 10
_PEER_GROUP_DEPTHS = range(3)
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _metric_columns() -> dict[str, Column]:
    """Return the metrics that are compared against peer group baselines."""
    # Zero marks a missing value, which is reported by the zero-fill audit and is not scored.
    fare, distance = (
        F.nullif(F.col(column), F.lit(0.0)) for column in ("fare_amount", "distance_km")
    )
    return {
        "fare": fare,
        "distance": distance,
        "duration": F.when(is_completed(), duration_micros() / MICROS_PER_MINUTE),
    }


def _peer_group_keys() -> dict[str, Column]:
    """Return the hash keys of three nested peer groups per metric, from coarsest to finest."""
    distance_bucket = F.when(
        F.col("distance_km") > 0, F.floor(4 * F.log1p(clip_distance()))
    )
    city = city_key("pickup_city")
    grouping_columns = {
        "fare": [is_completed(), distance_bucket, city],
        "distance": [F.lit(True), city == city_key("drop_city"), city],
        "duration": [F.lit(True), F.floor(distance_bucket / 4), distance_bucket],
    }
    return {
        f"{name}_groups": F.array(
            *(
                F.xxhash64(F.lit(f"{name} {depth}"), *columns[: depth + 1])
                for depth in _PEER_GROUP_DEPTHS
            )
        )
        for name, columns in grouping_columns.items()
    }


def _compute_peer_baselines(facts_df: DataFrame) -> DataFrame:
    """Compute the log-scale `centre` and `spread` of each finest-grained peer group, keyed by `peers`.

    Each group's median and spread are shrunk towards those of its parent, so a trip with few or no
    peers (e.g. due to a rare spelling of its city) is scored comparably to other trips.
    """
    memberships = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.get(f"{name}_groups", depth - 1).alias("wider"),
            F.get(f"{name}_groups", depth).alias("peers"),
            round_to_step(F.log(name), 0.01).alias("level"),
        )
        for name in _METRICS
        for depth in _PEER_GROUP_DEPTHS
    ]
    quartile_ranks = {
        "low": lambda n: n / 4,
        "centre": lambda n: n / 2,
        "high": lambda n: 3 * n / 4,
    }
    members_df = facts_df.select(F.inline(F.array(*memberships)))
    quartiles_df = compute_order_statistics(
        members_df, ["depth", "wider", "peers"], "level", quartile_ranks
    )
    spread = F.greatest(
        (F.col("high") - F.col("low")) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
    )
    group_stats_df = materialize(quartiles_df.withColumn("log_spread", F.log(spread)))

    weight = F.col("value_count") / (F.col("value_count") + _PRIOR_TRIP_COUNT)
    shrunk_stats = {
        name: weight * F.col(name) + (1 - weight) * F.col("around")[name]
        for name in ("centre", "log_spread")
    }
    baselines_df = group_stats_df.where("depth = 0")
    for depth in _PEER_GROUP_DEPTHS[1:]:
        parent_df = materialize(
            baselines_df.select(
                F.col("peers").alias("wider"), F.struct(*shrunk_stats).alias("around")
            )
        )
        baselines_df = lookup(
            group_stats_df.where(F.col("depth") == depth), parent_df, ["wider"]
        ).withColumns(shrunk_stats)
    return materialize(
        baselines_df.select("peers", "centre", F.exp("log_spread").alias("spread"))
    )


def _robust_z_score(metric: str) -> Column:
    """Return the absolute robust z-score of a metric against its peer group median, on a log scale."""
    z_score = F.abs(F.log(metric) - F.col(f"{metric}_centre")) / F.col(
        f"{metric}_spread"
    )
    return F.when(F.col(metric) <= 0, _INVALID_SENTINEL).otherwise(z_score)


def _join_trip_baselines(
    versions_df: DataFrame,
    trips_df: DataFrame,
    riders_df: DataFrame,
    drivers_df: DataFrame,
) -> DataFrame:
    """Enrich trip metrics with peer baselines, rider and rider-driver trip counts, and rider/driver existence flags."""
    update_counts_df = versions_df.groupBy("trip_id").agg(
        F.count_distinct("last_updated").alias("updates")
    )
    derived_columns = {**_metric_columns(), **_peer_group_keys()}
    facts_df = trips_df.withColumns(derived_columns).select(
        "trip_id", "rider_id", "driver_id", *derived_columns
    )
    join_keys = {
        f"{name}_peers": F.element_at(f"{name}_groups", -1) for name in _METRICS
    }
    join_keys["pair"] = F.when(
        all_not_null("rider_id", "driver_id"), F.struct("rider_id", "driver_id")
    )
    facts_df = materialize(
        join_null_safe(facts_df, update_counts_df, ["trip_id"], "left")
    ).withColumns(join_keys)
    baselines_df = _compute_peer_baselines(facts_df)
    lookup_tables = {
        **{
            f"{name}_peers": baselines_df.toDF(
                *(f"{name}_{column}" for column in baselines_df.columns)
            )
            for name in _METRICS
        },
        "pair": facts_df.groupBy("pair")
        .agg(F.count("*").alias("pair_trips"))
        .where("pair_trips > 1"),
        "rider_id": facts_df.groupBy("rider_id")
        .agg(F.count("*").alias("rider_trips"))
        .join(
            riders_df.selectExpr("rider_id", "true AS rider_listed"), "rider_id", "left"
        ),
        "driver_id": drivers_df.selectExpr("driver_id", "true AS driver_listed"),
    }
    return lookup_many(facts_df, lookup_tables)


def _compute_signals(enriched_trips_df: DataFrame) -> DataFrame:
    # Weight repeat rider-driver pairings by their share of the rider's trips, so a shared account that
    # repeats with every driver is not flagged. A rider or driver missing from its dimension table adds 1.
    pairing = F.expr(
        "coalesce((pair_trips - 1) * pair_trips / rider_trips, 0)"
        " + int(rider_id IS NOT NULL AND rider_listed IS NULL)"
        " + int(driver_id IS NOT NULL AND driver_listed IS NULL)"
    )
    signals = {name: _robust_z_score(name) for name in _METRICS} | {
        "corrections": F.col("updates") - 1,
        "pairing": pairing,
    }
    levels = {
        name: F.floor(_LEVELS_PER_LOG_UNIT * F.log1p(F.greatest(signal, F.lit(0))))
        for name, signal in signals.items()
    }
    return enriched_trips_df.withColumns(levels).select("trip_id", *SIGNALS)


def _compute_surprisal(signals_df: DataFrame) -> DataFrame:
    """Compute the surprisal for each signal and level. Each signal has fewer than 2,000 levels."""
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("level")))
    histogram_df = (
        signals_df.unpivot([], list(SIGNALS), "signal", "level")
        .groupBy("signal", "level")
        .count()
    )
    return histogram_df.select(
        "signal",
        "level",
        F.log10(F.sum("count").over(signal_window) / tail_count).alias("surprise"),
    )


def compute_anomaly_scores(
    versions_df: DataFrame,
    trips_df: DataFrame,
    riders_df: DataFrame,
    drivers_df: DataFrame,
) -> DataFrame:
    """Return each trip's `anomaly_score`, top contributing signal (`main_reason`) and per-signal surprisals."""
    signals_df = materialize(
        _compute_signals(
            _join_trip_baselines(versions_df, trips_df, riders_df, drivers_df)
        )
    )
    surprisal_df = materialize(_compute_surprisal(signals_df))
    lookup_tables = {
        name: surprisal_df.where(F.col("signal") == name)
        .select("level", "surprise")
        .toDF(name, f"{name}_surprise")
        for name in SIGNALS
    }
    surprisals = [F.col(f"{name}_surprise") for name in SIGNALS]
    score = sum(surprisals)
    main_reason = F.lit(list(SIGNALS))[
        F.array_position(F.array(*surprisals), F.greatest(*surprisals)) - 1
    ]
    return lookup_many(signals_df, lookup_tables).select(
        "trip_id",
        score.alias("anomaly_score"),
        F.when(score > 0, main_reason).alias("main_reason"),
        *surprisals,
    )
