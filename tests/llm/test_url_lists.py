"""Tests for point-in-time URL block/allow lists against hand-computed cases and an entry replay."""

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from basketrank.llm.url_lists import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.corpora import sort_nulls_first, with_conflicting_columns
from tests.support import rows, table

SECONDS_PER_DAY = 86_400


def at(epoch_seconds):
    return None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)


def make_entries_df(spark, entries):
    records = [
        (pattern, action, at(start), at(end)) for pattern, action, start, end in entries
    ]
    schema = "pattern string, action string, listed_at timestamp, expires_at timestamp"
    return table(spark, records, schema)


def make_captures_df(spark, captures):
    records = [(page_id, url, at(fetched_at)) for page_id, url, fetched_at in captures]
    return table(spark, records, "page_id long, url string, fetched_at timestamp")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.test", "block", 10, None),
        ("a.test", "block", 10, None),
        ("HTTP://A.test./", "remove", 20, None),
        ("a.test", "block", 2 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY),
        ("a.test", "allow", 5 * SECONDS_PER_DAY, None),
        ("b.test/x", "remove", 10, None),
        ("b.test/x", " Block", 10, 30),
        ("b.test/x/", "allow", 10, None),
        ("c.test", "block", 10, 5),
        *[(None, "block", 1, None), ("", "block", 1, None), ("d.test", None, 1, None)],
        *[("d.test", "shrug", 1, None), ("d.test", "block", None, None)],
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, entries))
    bounds = map(F.unix_seconds, ("valid_from", "valid_to"))
    assert rows(intervals_df.select("pattern", "action", *bounds)) == [
        ("a.test", "allow", 5 * SECONDS_PER_DAY, None),
        ("a.test", "block", 10, 20),
        ("a.test", "block", 2 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY),
        ("b.test/x", "block", 10, 30),
    ]


def test_classifies_all_edge_case_captures(spark):
    entries = [
        ("*.bad.test", "block", 10, None),
        ("bad.test/open", "allow", 10, None),
        ("old.test", "block", 0, None),
        ("old.test", "remove", 10, None),
        ("2.7", "block", 0, None),
        ("[2001:db8::1]", "block", 0, None),
    ]
    cases = [
        (1, "http://bad.test", 9, True),
        (2, "http://bad.test", 10, False),
        (2, "http://bad.test", 10, False),
        (None, "HTTPS://me@WWW.Bad.Test.:8080/a?b#c", 10, False),
        (3, "http://notbad.test/?next=http://bad.test", 10, True),
        (4, "http://bad.test@fine.test/", 10, True),
        (5, "bad.test//%6Fpen/100%", 10, True),
        (6, "http://bad.test/opener", 10, False),
        (7, "http://old.test", 10, True),
        (8, "http://old.test", None, True),
        (9, "http://bad.test", None, False),
        (10, None, 10, True),
        (11, "", 10, True),
        (12, "http://192.0.2.7/", 10, True),
        (13, "http://[2001:DB8::1]:80/", 10, False),
        (14, "http://" + "a." * 5000 + "bad.test" + "/b" * 50_000, 10, False),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [case[:3] for case in cases])
    )
    entries_df = (
        make_entries_df(spark, entries)
        .drop("expires_at")
        .withColumn("valid_from", F.lit("x"))
    )
    classified_df = classify_captures(captures_df, entries_df).select("page_id", "kept")
    assert rows(classified_df) == sort_nulls_first(
        [(case[0], case[3]) for case in cases]
    )
    allowed_df = captures_df.filter(
        F.col("page_id").isin([case[0] for case in cases if case[3]])
    )
    assert rows(drop_blocked(captures_df, entries_df)) == rows(allowed_df)


def test_skewed_host_with_long_history_matches_replay(spark, as_if_huge):
    rng = random.Random(1)
    patterns_by_depth = [
        "a.test",
        "a.test/x",
        "a.test/x/y",
        "www.a.test",
        "www.a.test/x",
    ]
    timestamps = rng.sample(range(0, 20 * SECONDS_PER_DAY, 3600), 300)
    entries = [
        (
            rng.choice(patterns_by_depth),
            rng.choice(["block", "allow", "remove"]),
            listed_at,
            listed_at + SECONDS_PER_DAY,
        )
        for listed_at in sorted(timestamps)
    ]
    captures = [(n, f"{rng.choice(patterns_by_depth)}/z", 3600 * n) for n in range(500)]

    def replay_entries(url, fetched_at):
        latest = {entry[0]: entry for entry in entries if entry[2] <= fetched_at}
        for pattern in reversed(patterns_by_depth):
            _, action, _, expires_at = latest.get(pattern, (None, "remove", 0, 0))
            if (
                f".{pattern}/" in f".{url}"
                and action != "remove"
                and fetched_at < expires_at
            ):
                return action == "allow", pattern
        return True, None

    classified_df = classify_captures(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    expected = [
        (page_id, *replay_entries(url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert rows(classified_df.select("page_id", "kept", "pattern")) == expected


def test_empty_list_allows_all_and_empty_captures_return_no_rows(spark):
    captures_df = make_captures_df(spark, [(1, "a.test", 1)])
    assert rows(
        classify_captures(captures_df, make_entries_df(spark, [])).select("kept")
    ) == [(True,)]
    entries_df = make_entries_df(spark, [("a.test", "block", 0, None)])
    assert rows(classify_captures(make_captures_df(spark, []), entries_df)) == []
