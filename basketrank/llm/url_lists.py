"""Point-in-time URL filters that check each capture against the lists as of its fetch time.

A list is a table of dated entries ``pattern, action, listed_at`` and, optionally, ``expires_at``.
A pattern is a host, which also matches its subdomains, with an optional path, which also matches
its subpaths: ``example.com`` or ``example.com/forum``. The action is ``block`` or ``allow``, or
``remove`` to take the pattern off the list. An entry is valid until the pattern's next entry.

The as-of join uses two equi-joins, each with a unique join key on the list side. The first finds
the last day on which a pattern changed before the fetch, and the second finds the interval within
that day. This avoids fan-out for a hot host with a long history. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.llm.documents import KEPT, ROW, row_struct
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize_with_cleanup, materialize

URL, FETCHED_AT = "url", "fetched_at"
PATTERN = "pattern"
ACTION = "action"
LISTED_AT = "listed_at"
EXPIRES_AT = "expires_at"
VALID_FROM, VALID_TO = "valid_from", "valid_to"

# In ascending precedence, used to break ties between a pattern's entries in the same second.
ACTIONS = ["remove", "allow", "block"]

# Scheme, user, host (group 1), port and path (group 2). Only the host is required.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
_SECONDS_PER_DAY = 86_400
_CAPTURE = "capture"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern, action, valid_from, valid_to`` per entry, with ``valid_to`` exclusive.

    Times are truncated to seconds, and an open end is null. Entries without a host, a date or a
    known action are skipped. Ties within a second prefer ``block``, then ``allow``, then
    ``remove``, and after that the later expiry, so duplicate entries have no effect.
    """
    intervals = _build_daily_intervals(entries).select(PATTERN, F.inline("intervals"))
    return intervals.withColumns(
        {bound: F.timestamp_seconds(bound) for bound in (VALID_FROM, VALID_TO)}
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, id_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return each row's ``id_cols``, ``url``, ``fetched_at``, ``kept`` and best-matching entry.

    Among the entries valid at fetch time, the best match has the longest host and then the longest
    path; its ``pattern, action, valid_from, valid_to`` are null if nothing matches. A capture is
    kept unless that entry blocks it, so it is also kept if its URL is null, empty or malformed, or
    the list is empty. A null fetch time matches only open-ended entries. Duplicate rows are each
    classified, URLs may be of any length, and other columns are dropped.
    """
    row = F.struct(*id_cols, URL, FETCHED_AT).alias(ROW)
    joined = lookup_join(
        captures.select(row, _capture_key()),
        _find_deciding_intervals(captures, entries),
        _CAPTURE,
        "left",
    )
    return joined.select(
        f"{ROW}.*",
        (~F.col(ACTION).eqNullSafe("block")).alias(KEPT),
        PATTERN,
        ACTION,
        *(F.timestamp_seconds(bound).alias(bound) for bound in (VALID_FROM, VALID_TO)),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of ``captures`` that :func:`classify_captures` keeps, unchanged."""
    blocked = (
        _find_deciding_intervals(captures, entries)
        .filter(F.col(ACTION) == "block")
        .select(_CAPTURE)
    )
    rows = captures.select(row_struct(), _capture_key())
    return lookup_join(rows, blocked, _CAPTURE, "left_anti").select(f"{ROW}.*")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, without user, port, a leading ``*.`` or surrounding dots."""
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("*."))


def _labels(url: Column) -> Column:
    host = extract_host(url)
    labels = F.array_remove(F.split(host, r"\."), "")
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(labels)


def _segments(url: Column) -> Column:
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.transform(
        F.array_remove(F.split(path, "/"), ""),
        lambda segment: F.coalesce(F.try_url_decode(segment), segment),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return F.unix_seconds(F.col(timestamp_col).cast("timestamp"))


def _capture_key() -> Column:
    """Build the join key from URL and fetch time. A null fetch time sorts after every timestamp."""
    fetch_time = F.coalesce(_to_epoch_seconds(FETCHED_AT), F.lit(2**63 - 1))
    return F.struct(
        F.col(URL).cast("string").alias(URL), fetch_time.alias("second")
    ).alias(_CAPTURE)


def _build_daily_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern, n_labels, n_segments, since, intervals`` for each day a pattern changes.

    A day has at most one change per second, and a pattern's window partition one row per day.
    """
    labels = _labels(F.col(PATTERN))
    segments = _segments(F.col(PATTERN))
    expiry = (
        _to_epoch_seconds(EXPIRES_AT)
        if EXPIRES_AT in entries.columns
        else F.lit(None).cast("long")
    )
    action = F.lower(F.trim(ACTION))
    valid_entries = entries.dropna(subset=LISTED_AT).filter(
        (F.size(labels) > 0) & action.isin(ACTIONS)
    )
    precedence = F.struct(
        F.array_position(F.lit(ACTIONS), action), expiry.isNull(), expiry
    )
    top_entry = F.max_by(
        F.struct(action.alias(ACTION), expiry.alias("expiry")), precedence
    )
    pattern_cols = (PATTERN, "n_labels", "n_segments")
    changes = (
        valid_entries.withColumns({"_labels": labels, "_segments": segments})
        .groupBy(
            _format_pattern(F.col("_labels"), F.col("_segments")),
            F.size("_labels"),
            _to_epoch_seconds(LISTED_AT),
        )
        .agg(F.max(F.size("_segments")), top_entry)
        .toDF(PATTERN, "n_labels", VALID_FROM, "n_segments", "winner")
    )
    sorted_changes = F.sort_array(F.collect_list(F.struct(VALID_FROM, "winner.*")))
    daily_changes = changes.groupBy(
        PATTERN, F.floor(F.col(VALID_FROM) / _SECONDS_PER_DAY)
    ).agg(
        *(F.max(name).alias(name) for name in pattern_cols[1:]),
        F.min(VALID_FROM).alias("since"),
        sorted_changes.alias("changes"),
    )

    def build_interval(change: Column, i: Column) -> Column:
        superseded_at = F.coalesce(F.get("changes", i + 1)[VALID_FROM], "next_day")
        return F.struct(
            change[ACTION].alias(ACTION),
            change[VALID_FROM].alias(VALID_FROM),
            F.least(superseded_at, change["expiry"]).alias(VALID_TO),
        )

    intervals = F.filter(
        F.transform("changes", build_interval),
        lambda interval: (interval[ACTION] != "remove")
        & _interval_contains(interval, interval[VALID_FROM]),
    )
    next_day = F.lead("since").over(Window.partitionBy(PATTERN).orderBy("since"))
    with_next_day = daily_changes.withColumn("next_day", next_day)
    return with_next_day.select(*pattern_cols, "since", intervals.alias("intervals"))


def _interval_contains(interval: Column, epoch_seconds: Column) -> Column:
    is_before_end = interval[VALID_TO].isNull() | (epoch_seconds < interval[VALID_TO])
    return (interval[VALID_FROM] <= epoch_seconds) & is_before_end


def _explode_url_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return ``capture, pattern, depth`` for each pattern matching a URL, up to the given depth."""
    url = F.col(_CAPTURE)[URL]
    labels = F.col("labels")
    segments = F.col("segments")
    n_labels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    n_segments = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
    host = F.slice(labels, -F.col("n_labels"), F.col("n_labels"))
    return (
        captures.select(_capture_key())
        .distinct()
        .withColumns({"labels": _labels(url), "segments": _segments(url)})
        .filter(F.size(labels) > 0)
        .withColumn("n_labels", F.explode(n_labels))
        .withColumn("n_segments", F.explode(n_segments))
        .select(
            _CAPTURE,
            _format_pattern(host, F.slice(segments, 1, F.col("n_segments"))).alias(
                PATTERN
            ),
            F.struct("n_labels", "n_segments").alias("depth"),
        )
    )


def _find_deciding_intervals(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active interval for each distinct ``capture`` that has one."""

    def compute() -> DataFrame:
        daily_intervals = materialize(_build_daily_intervals(entries))
        max_labels, max_segments = daily_intervals.agg(
            F.max("n_labels"), F.max("n_segments")
        ).first()
        change_days = materialize(
            daily_intervals.groupBy(PATTERN).agg(F.collect_list("since").alias("days"))
        )
        fetch_time = F.col(_CAPTURE)["second"]

        candidates = _explode_url_patterns(captures, max_labels or 1, max_segments or 0)
        last_day = F.array_max(
            F.filter("days", lambda since: since <= fetch_time)
        ).alias("since")
        matched = lookup_join(candidates, change_days, PATTERN)
        with_last_day = materialize(
            matched.select(_CAPTURE, PATTERN, "depth", last_day)
        )

        active_interval = F.inline(
            F.filter(
                "intervals", lambda interval: _interval_contains(interval, fetch_time)
            )
        )
        with_intervals = lookup_join(with_last_day, daily_intervals, [PATTERN, "since"])
        entry = F.struct(PATTERN, ACTION, VALID_FROM, VALID_TO)
        return (
            with_intervals.select(_CAPTURE, PATTERN, "depth", active_interval)
            .groupBy(_CAPTURE)
            .agg(F.max_by(entry, "depth").alias("entry"))
            .select(_CAPTURE, "entry.*")
        )

    return materialize_with_cleanup(captures.sparkSession, compute)
