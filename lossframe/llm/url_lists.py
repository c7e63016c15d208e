"""Point-in-time matching of captures against URL blocklists and allowlists, using only built-in functions.

Dated entries are converted to validity intervals. For the as-of join, time is bucketed at several scales, and each
interval is assigned to one or two buckets at the scale just above its length. A capture then probes one bucket per
scale and matches only a few intervals per list there, regardless of how long a domain's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from lossframe import runtime
from lossframe.operators.joins import lookup_join

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Matches an optional scheme and userinfo, the host, an optional port, and the path up to a query or fragment.
_URL_REGEX = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

# Timestamps are in microseconds. These min and max sentinels lie outside the range of real timestamps.
_DAWN, _DUSK = -(1 << 60), 1 << 60
_MICROS_PER_DAY = 86_400_000_000

# Buckets at each scale are 2**3 times as wide as those at the scale below.
_SCALE_BITS = 3


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name``, ``pattern``, ``action``, ``dated_at`` and optional ``expires_at`` to validity intervals.

    A pattern is a domain, which also matches its subdomains, with an optional path, which also matches its subpaths.
    A block or allow entry is valid from its date until it expires or is superseded by the next entry for the same list
    and pattern; ``remove`` only closes the previous entry. The result has ``list_name``, ``pattern``, ``action``,
    ``valid_from`` (inclusive) and ``valid_to`` (exclusive), with both bounds in microseconds.

    An entry with a null date has no lower bound. Entries with no host or an unknown action are ignored. Ties on date
    are broken by action (``remove`` over ``block`` over ``allow``) and then by latest expiry.
    """
    expiry = _to_micros("expires_at") if "expires_at" in entries.columns else lit(None)
    key_cols = ["list_name", "pattern"]
    changes = (
        entries.filter(
            col("action").isin(BLOCK, ALLOW, REMOVE)
            & (size(_host_labels("pattern")) > 0)
        )
        .select(
            "list_name",
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            coalesce(_to_micros("dated_at"), lit(_DAWN)).alias("valid_from"),
            struct("action", coalesce(expiry, lit(_DUSK)).alias("expiry")).alias(
                "change"
            ),
        )
        .groupBy(*key_cols, "valid_from")
        .agg(F.max("change").alias("change"))
    )

    # Window each pattern's entries by day. Only the first and last entry of each day enter the cross-day window.
    day_window = Window.partitionBy(
        *key_cols, floor(col("valid_from") / _MICROS_PER_DAY)
    ).orderBy("valid_from")
    daily = changes.withColumns(
        {
            "next": lead("valid_from").over(day_window),
            "previous": lag("valid_from").over(day_window),
        }
    )
    is_interior = col("next").isNotNull() & col("previous").isNotNull()
    next_start = lead("valid_from").over(
        Window.partitionBy(*key_cols).orderBy("valid_from")
    )
    with_next = daily.filter(is_interior).union(
        daily.filter(~is_interior).withColumn("next", coalesce("next", next_start))
    )
    valid_to = least("next", "change.expiry").alias("valid_to")
    intervals = with_next.select(*key_cols, "change.action", "valid_from", valid_to)
    return intervals.filter(
        (col("action") != REMOVE) & (col("valid_from") < col("valid_to"))
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``fetched_at``, ``blocked``, and the matched ``list_name`` and ``pattern``.

    Among the entries valid at fetch time, the longest host takes precedence, then the longest path. Ties go to block
    over allow, then to the first list by name. Host matching ignores case, port and userinfo; path matching is exact.
    A capture with a null fetch time is evaluated against the state after the last entry and expiry, and one without a
    host is never blocked. Duplicate rows are preserved.
    """
    bucketed = runtime.checkpoint(_bucket_intervals(build_validity_intervals(entries)))
    max_depths = bucketed.agg(F.max("n_labels"), F.max("n_folders")).first()
    scales = bucketed.groupBy("pattern").agg(collect_set("scale").alias("scales"))

    base_df = captures.select("page_id", "url", "fetched_at")
    patterns = explode(
        _candidate_patterns(
            col("labels"), col("folders"), max_depths[0] or 0, max_depths[1] or 0
        )
    )
    parsed = base_df.withColumns(
        {"labels": _host_labels("url"), "folders": _path_segments("url")}
    )
    candidates = parsed.withColumn("pattern", patterns)
    fetch_time = coalesce(_to_micros("fetched_at"), lit(_DUSK - 1))
    probes = (
        lookup_join(
            candidates.select("url", "fetched_at", "pattern"), scales, ["pattern"]
        )
        .select("url", "fetched_at", "pattern", explode("scales").alias("scale"))
        .withColumn("cell", _time_bucket(fetch_time))
    )
    active = lookup_join(probes, bucketed, ["pattern", "scale", "cell"]).filter(
        (col("valid_from") <= fetch_time) & (fetch_time < col("valid_to"))
    )
    is_allow = (col("action") == ALLOW).alias("allows")
    best_entry = F.min(
        struct(-col("n_labels"), -col("n_folders"), is_allow, "list_name", "pattern")
    )
    best_matches = active.groupBy("url", "fetched_at").agg(best_entry.alias("entry"))
    blocked = coalesce(~col("entry.allows"), lit(False)).alias("blocked")
    joined = lookup_join(base_df, best_matches, ["url", "fetched_at"], "left")
    return joined.select(*base_df.columns, blocked, "entry.list_name", "entry.pattern")


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    length_bits = length(F.bin(col("valid_to") - col("valid_from")))
    derived_cols = {
        "scale": (ceil(length_bits / _SCALE_BITS) * _SCALE_BITS).cast("int"),
        "n_labels": size(_host_labels("pattern")),
        "n_folders": size(_path_segments("pattern")),
    }
    buckets = sequence(
        _time_bucket(col("valid_from")), _time_bucket(col("valid_to") - 1)
    )
    return intervals.withColumns(derived_cols).withColumn("cell", explode(buckets))


def _candidate_patterns(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every combination of host suffix and path prefix, up to ``max_labels`` and ``max_segments`` parts."""

    def patterns_for_suffix(n_labels: Column) -> Column:
        depths = sequence(lit(0), least(size(segments), lit(max_segments)))
        return transform(
            depths,
            lambda n: _build_pattern(
                F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n)
            ),
        )

    limit = least(size(labels), lit(max_labels))
    return when(
        labels.isNotNull() & (limit > 0),
        flatten(transform(sequence(lit(1), limit), patterns_for_suffix)),
    )


def _host_labels(url_col: str) -> Column:
    return array_remove(split(lower(regexp_extract(url_col, _URL_REGEX, 1)), r"\."), "")


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_REGEX, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_micros(timestamp_col: str) -> Column:
    return unix_micros(col(timestamp_col).cast("timestamp"))


def _time_bucket(micros: Column) -> Column:
    return call_function("shiftright", micros, col("scale"))
