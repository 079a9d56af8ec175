"""Find city spellings that are missing from the alias list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.labels import standard_city
from farehouse.functions.trips import all_not_null
from farehouse.operators.graphs import find_roots
from farehouse.operators.joins import lookup
from farehouse.schemas import CITY_COLUMNS
from farehouse.sources.scratch import materialize

# Co-occurrence threshold: a spelling's parent must appear in at least 1 in N of that spelling's trips.
_ONE_IN = 10


def _frequency_sort_key(count_column: str, name_column: str) -> Column:
    """Build a sort key that orders by frequency descending, then by name ascending."""
    return F.struct(
        (-F.col(count_column)).alias("rarity"), F.col(name_column).alias("name")
    )


def audit_spellings(
    feed: DataFrame, rider_export: DataFrame, driver_export: DataFrame
) -> DataFrame:
    """Count each spelling's occurrences and suggest the most frequent matching city, ignoring case and padding."""
    trip_spellings = feed.select(
        F.explode(F.array(*CITY_COLUMNS)).alias("spelling"),
        F.lit(True).alias("in_trip"),
    )
    export_spellings = (
        rider_export.select("city")
        .union(driver_export.select("city"))
        .select("city", F.lit(False))
    )
    spelling_counts = materialize(
        trip_spellings.union(export_spellings)
        .where(F.col("spelling") != "")
        .groupBy("spelling")
        .agg(
            F.count_if("in_trip").alias("trip_uses"),
            F.count_if(~F.col("in_trip")).alias("export_uses"),
        )
        .withColumn("mapped_city", standard_city(F.col("spelling")))
    ).withColumn("kin", F.lower(F.trim("mapped_city")))
    suggestions = (
        spelling_counts.groupBy("kin", "mapped_city")
        .agg(F.sum(F.col("trip_uses") + F.col("export_uses")).alias("uses"))
        .groupBy("kin")
        .agg(
            F.min(_frequency_sort_key("uses", "mapped_city"))["name"].alias(
                "suggested_city"
            )
        )
    )
    audit = lookup(spelling_counts, suggestions, ["kin"]).drop("kin")
    return audit.withColumn(
        "needs_alias", F.col("suggested_city") != F.col("mapped_city")
    )


def _find_mixed_spelling_occurrences(
    occurrences: DataFrame, spelling_counts: DataFrame
) -> DataFrame:
    """Return occurrences in multi-spelling trips, with each trip's spelling count (`width`) and top-ranked spelling."""
    sort_keys = spelling_counts.select(
        "spelling", _frequency_sort_key("trip_count", "spelling").alias("standing")
    )
    ranked = lookup(occurrences, sort_keys, ["spelling"]).select("trip_id", "standing")
    trip_stats = ranked.groupBy("trip_id").agg(
        F.count("*").alias("width"), F.min("standing").alias("leader")
    )
    return lookup(
        ranked, materialize(trip_stats.where("width > 1")), ["trip_id"]
    ).where(all_not_null("width"))


def _count_shared_trips(mixed_occurrences: DataFrame) -> DataFrame:
    """Count the trips each spelling shares with each higher-ranked candidate parent.

    To avoid a quadratic self-join on a trip with many spellings, each spelling is paired in all its trips
    except the widest (the one with the most spellings). Candidates that co-occur only there cannot outrank
    that trip's top-ranked spelling; for the others, a lookup determines whether it adds one to the count.
    """
    widest_trips = mixed_occurrences.groupBy("standing").agg(
        F.max(F.struct("width", "trip_id", "leader")).alias("widest")
    )
    widest_trips = widest_trips.selectExpr(
        "standing", "widest.trip_id AS widest_trip", "widest.leader AS candidate"
    )
    trip_candidates = mixed_occurrences.selectExpr("trip_id", "standing AS candidate")
    other_trip_pairs = (
        lookup(mixed_occurrences, widest_trips.drop("candidate"), ["standing"])
        .where("trip_id != widest_trip")
        .join(trip_candidates, "trip_id")
        .selectExpr("standing", "widest_trip", "candidate", "1 AS shared")
    )
    pair_counts = (
        other_trip_pairs.union(widest_trips.withColumn("shared", F.lit(0)))
        .where("candidate < standing")
        .groupBy("standing", "candidate", F.col("widest_trip").alias("trip_id"))
        .agg(F.sum("shared").alias("elsewhere"))
    )
    return pair_counts.join(
        trip_candidates.withColumn("in_widest", F.lit(1)),
        ["trip_id", "candidate"],
        "left",
    ).selectExpr(
        "standing", "candidate", "elsewhere + coalesce(in_widest, 0) AS shared_trips"
    )


def _find_best_candidates(mixed_occurrences: DataFrame) -> DataFrame:
    """For each spelling, find the higher-ranked `candidate` with the most `shared_trips`.

    Spellings that occur in exactly the same multi-spelling trips are grouped. Only each group's top-ranked
    representative is paired, since it is the group's best candidate for any other spelling. The rest share
    all those trips with it, so they map to it, or to its own candidate if that also occurs in all of them.
    """
    trip_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "trip_id")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    trip_set_fingerprint = F.struct(F.count("*").alias("size"), *trip_set_hashes).alias(
        "trips"
    )
    spellings = materialize(
        mixed_occurrences.groupBy("standing").agg(trip_set_fingerprint)
    )
    representatives = materialize(
        spellings.groupBy("trips").agg(F.min("standing").alias("standing"))
    )
    pair_counts = _count_shared_trips(
        materialize(
            lookup(mixed_occurrences, representatives, ["standing"])
            .where(all_not_null("trips"))
            .drop("trips")
        )
    )
    best_candidate = F.min(
        F.struct((-F.col("shared_trips")).alias("apart"), "candidate", "shared_trips")
    )
    group_candidates = representatives.join(
        pair_counts.groupBy("standing").agg(best_candidate.alias("best")),
        "standing",
        "left",
    )
    use_representative = F.expr(
        "standing != first AND NOT best.shared_trips <=> trips.size"
    )
    return lookup(
        spellings,
        materialize(group_candidates.withColumnRenamed("standing", "first")),
        ["trips"],
    ).select(
        "standing",
        F.when(use_representative, F.col("first"))
        .otherwise(F.col("best.candidate"))
        .alias("candidate"),
        F.when(use_representative, F.col("trips.size"))
        .otherwise(F.col("best.shared_trips"))
        .alias("shared_trips"),
    )


def discover_aliases(feed: DataFrame) -> DataFrame:
    """Infer an alias list from pickup city spellings that vary across versions of the same trip.

    A spelling's parent is the more frequent spelling it co-occurs with most, provided they share at least
    10% of the spelling's trips. Following parent links to the root gives its `canonical_city`.
    """
    occurrences = materialize(
        feed.where(all_not_null("trip_id") & (F.col("pickup_city") != ""))
        .select("trip_id", F.col("pickup_city").alias("spelling"))
        .distinct()
    )
    spelling_counts = materialize(
        occurrences.groupBy("spelling").agg(F.count("*").alias("trip_count"))
    )
    parents = (
        _find_best_candidates(
            materialize(_find_mixed_spelling_occurrences(occurrences, spelling_counts))
        )
        .where(F.col("shared_trips") * _ONE_IN >= -F.col("standing.rarity"))
        .selectExpr(
            "standing.name AS spelling",
            "candidate.name AS parent_spelling",
            "shared_trips",
        )
    )
    aliases = materialize(
        spelling_counts.join(parents, "spelling", "left").fillna({"shared_trips": 0})
    )
    roots = find_roots(
        aliases.selectExpr(
            "spelling AS node", "coalesce(parent_spelling, spelling) AS parent"
        )
    )
    return aliases.join(
        roots.selectExpr("node AS spelling", "root AS canonical_city"), "spelling"
    )
