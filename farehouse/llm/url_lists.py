"""Screen captures against URL blocklists and allowlists as of each capture's fetch time.

Each list is a changelog of timestamped entries, which is converted to validity intervals. For every pattern
that matches a capture's URL, an as-of join selects the latest interval starting at or before the fetch.
This avoids joining a capture to all of a pattern's intervals, and a hot host's timeline is split to limit skew.

A pattern is a host, which also matches its subdomains, and an optional path, which also matches its
subpaths: "example.com/ads" matches "https://www.example.com/ads/1.gif" but not "example.com/adsl". A query
string is treated as an additional path segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup
from farehouse.operators.sequences import Sequences, preceding_max, next_row
from farehouse.sources.scratch import materialize

# Supported actions in ascending precedence, used to break ties for the same list, pattern and timestamp.
ACTIONS = ("allow", "remove", "block")

_URL_PREFIX_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_HOST_PATTERN = r"^(\[[^\]/]*\]|[^/?#:\s]*)"
_MAX_TIMESTAMP_MICROS = 2**63 - 1


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add host `labels` and decoded path `segments`, dropping rows without a host.

    The scheme, userinfo, port and fragment are ignored.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(F.array_append(acc, segment))
        )

    stripped_url = F.btrim(
        F.regexp_replace(url_col, _URL_PREFIX_PATTERN, ""), F.lit(" \t\r\n")
    )
    path, query = F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(
        "rest", r"^[^?#]*(\?[^#]+)", 1
    )
    parts = F.array_append(
        F.split(F.coalesce(F.try_url_decode(path), path), "/"), query
    )
    return (
        df.withColumn("rest", stripped_url)
        .select(
            *df.columns,
            F.array_remove(
                F.split(F.lower(F.regexp_extract("rest", _HOST_PATTERN, 1)), r"\."), ""
            ).alias("labels"),
            F.aggregate(parts, F.array().cast("array<string>"), resolve_segment).alias(
                "segments"
            ),
        )
        .where("size(labels) > 0")
    )


def _build_url_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a changelog of list entries to rows of `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    An entry has `list_name`, `pattern`, an `action` from ACTIONS, `effective_at` and, optionally, `expires_at`.
    It is valid from `effective_at` (inclusive) until it expires or the list's next entry for that pattern
    takes effect (exclusive). A null timestamp means unbounded. Entries are deduplicated, and those without a
    host or a known action are dropped. `host_depth` and `path_depth` count the parts of the normalized pattern.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    valid_entries = entries.select(
        "list_name",
        "pattern",
        F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
        .cast("int")
        .alias("strength"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        expiry.cast("timestamp").alias("expiry"),
    ).where("strength > 0")
    normalized = _with_url_parts(valid_entries, "pattern").withColumns(
        {
            "pattern": _build_url_pattern("labels", "segments"),
            "host_depth": F.size("labels"),
            "path_depth": F.size("segments"),
        }
    )
    changes = normalized.groupBy(
        "list_name", "pattern", "host_depth", "path_depth", "valid_from"
    ).agg(
        F.max(
            F.struct("strength", F.isnull("expiry").alias("lasting"), "expiry")
        ).alias("entry")
    )
    timeline = Sequences.of(changes, ["list_name", "pattern"], ["valid_from"]).measure(
        next=next_row("valid_from")
    )
    intervals = timeline.rows().select(
        "list_name",
        "pattern",
        F.element_at(F.lit(list(ACTIONS)), F.col("entry.strength")).alias("action"),
        "valid_from",
        F.least("entry.expiry", "next.valid_from").alias("valid_to"),
        "host_depth",
        "path_depth",
    )
    return intervals.where(
        "action != 'remove' AND (valid_from < valid_to) IS NOT FALSE"
    )


def _match_url_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per `fetch` and each `pattern` and `list_name` matching its URL, regardless of validity period."""
    # Cap at the maximum pattern depth to bound the number of join keys per URL, however long it is.
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    host_depths = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_host_depth or 1))
    )
    path_depths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_path_depth or 0))
    )
    join_key = _build_url_pattern(
        F.slice("labels", -F.col("host"), F.col("host")),
        F.slice("segments", 1, F.col("path")),
    )
    probes = (
        _with_url_parts(fetches, "fetch.url")
        .withColumn("host", F.explode(host_depths))
        .withColumn("path", F.explode(path_depths))
        .select("fetch", join_key.alias("pattern"))
    )
    # Each set has at most one element per list, regardless of list size. The struct preserves null list names.
    lists_by_pattern = materialize(
        intervals.groupBy("pattern").agg(
            F.collect_set(F.struct("list_name")).alias("lists")
        )
    )
    return lookup(probes, lists_by_pattern, ["pattern"]).select(
        "fetch", "pattern", F.inline("lists")
    )


def active_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join distinct `fetch` rows (structs of `url` and `micros`) to each `entry` active at fetch time."""
    intervals = materialize(intervals)
    entry = F.struct(
        "valid_from",
        "valid_to",
        "list_name",
        "pattern",
        "action",
        "host_depth",
        "path_depth",
    )
    starts = intervals.select(
        "list_name",
        "pattern",
        F.unix_micros("valid_from").alias("micros"),
        entry.alias("entry"),
    )
    probes = _match_url_patterns(fetches, intervals).withColumn(
        "micros", F.col("fetch.micros")
    )
    # Interval starts have a null `fetch`, so they sort before captures with the same timestamp.
    events = starts.unionByName(probes, allowMissingColumns=True)
    timeline = Sequences.of(
        events, ["list_name", "pattern"], ["micros", "fetch"], by_share_alone=True
    )
    timeline = timeline.measure(begun=preceding_max(F.col("entry")))
    is_active = "fetch IS NOT NULL AND begun IS NOT NULL AND (micros < unix_micros(begun.valid_to)) IS NOT FALSE"
    return (
        timeline.rows().where(is_active).select("fetch", F.col("begun").alias("entry"))
    )


def screen_captures(
    captures: DataFrame,
    intervals: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add `blocked`, the `active_entries` count and `deciding_entry`, using intervals from `build_validity_intervals`.

    Entries active at fetch time are ranked by deepest host, then deepest path, then block over allow,
    then greatest list name. A capture with no active entries, such as one with a null or hostless URL, is
    not blocked. A capture with a null timestamp is checked against the open-ended entries.

    All rows are preserved, including duplicates. Existing columns with any of the three names are replaced.
    """
    micros = F.coalesce(
        F.unix_micros(F.col(fetched_at_col).cast("timestamp")),
        F.lit(_MAX_TIMESTAMP_MICROS),
    )
    fetch = F.struct(F.col(url_col).alias("url"), micros.alias("micros")).alias("fetch")
    precedence = F.struct(
        "host_depth",
        "path_depth",
        F.expr("action = 'block' AS blocks"),
        F.struct("list_name", "pattern", "action", "valid_from", "valid_to").alias(
            "entry"
        ),
    )
    decisions = (
        active_entries(captures.select(fetch).distinct(), intervals)
        .select("fetch", "entry.*")
        .groupBy("fetch")
        .agg(F.count("*").alias("entries"), F.max(precedence).alias("winner"))
    )
    joined = lookup(
        captures.select(fetch, F.struct("*").alias("capture")),
        materialize(decisions),
        ["fetch"],
    )
    screened = (
        F.col("capture")
        .withField("blocked", F.coalesce("winner.blocks", F.lit(False)))
        .withField("active_entries", F.coalesce("entries", F.lit(0)))
        .withField("deciding_entry", F.col("winner.entry"))
    )
    return joined.select(screened.alias("capture")).select("capture.*")
