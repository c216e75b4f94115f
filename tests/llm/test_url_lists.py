"""All URL lists and captures in these tests are synthetic."""

import random

from shoplens.llm import frames
from shoplens.llm.url_lists import flag_blocked_captures, build_validity_intervals
from shoplens.operators import joins
from tests.llm.support import with_conflicting_columns
from tests.support import make_timestamp, collect_sorted_rows, settings


def make_entries_df(spark, *rows):
    timestamped_rows = [
        (*row[:3], None if row[3] is None else make_timestamp(row[3])) for row in rows
    ]
    return spark.createDataFrame(
        timestamped_rows,
        "list_name string, pattern string, action string, effective_at timestamp",
    )


def make_captures_df(spark, *rows):
    timestamped_rows = [
        (capture_id, url, None if minute is None else make_timestamp(minute))
        for capture_id, (url, minute) in enumerate(rows)
    ]
    return spark.createDataFrame(
        timestamped_rows, "id long, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 0),
        ("block", 5),
        ("remove", 10),
        ("remove", 20),
        (" Allow", 20),
        ("block", 30),
        ("?", 40),
    ]
    edge_case_rows = [
        (None, "b.example", "block", 1),
        ("a", None, "block", 1),
        ("a", "/x", "block", 1),
        ("a", "c", "block", None),
    ]
    entries_df = make_entries_df(
        spark,
        *[("a", "https://A.example./x/", *entry) for entry in history * 2],
        *edge_case_rows,
    )
    assert collect_sorted_rows(build_validity_intervals(entries_df)) == [
        (None, "b.example", "block", make_timestamp(1), None),
        ("a", "a.example/x", "allow", make_timestamp(20), make_timestamp(30)),
        ("a", "a.example/x", "block", make_timestamp(0), make_timestamp(10)),
        ("a", "a.example/x", "block", make_timestamp(30), None),
    ]


def test_urls_match_whole_domain_labels_and_path_segments_within_validity_interval(
    spark,
):
    entries = [("a", "bad.example", "block", 10), ("a", "bad.example", "remove", 20)]
    entries += [("b", "bad.example/ok", "allow", 0)]
    expected = {
        ("http://bad.example", 9): False,
        ("http://bad.example", 10): True,
        ("http://bad.example", 20): False,
        ("HTTPS://user@WWW.Bad.Example.:8080/okay?ok#ok", 15): True,
        ("bad.example/ok/page", 15): False,
        ("http://notbad.example/?to=me@bad.example", 15): False,
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 50_000, 15): True,
        ("http://bad.example", None): False,
        ("", 15): False,
        (None, 15): False,
    }
    captures_df = with_conflicting_columns(
        make_captures_df(spark, *expected), "pattern", "row", "capture"
    )
    flagged_df = flag_blocked_captures(
        captures_df.union(captures_df), make_entries_df(spark, *entries)
    )
    assert collect_sorted_rows(flagged_df, "id", "blocked") == sorted(
        [*enumerate(expected.values())] * 2
    )
    assert set(collect_sorted_rows(flagged_df, "row", "capture")) == {
        ("theirs", "theirs")
    }


def test_salted_shuffle_join_matches_changelog_replay(spark, monkeypatch):
    rng = random.Random(6)
    patterns = [
        "example",
        "hot.example",
        "hot.example/a",
        "hot.example/a/b",
        "w.hot.example",
        "cold.example/a",
    ]
    actions = ["remove", "allow", "block"]
    changelog = [
        (rng.choice("xy"), rng.choice(patterns), rng.choice(actions), rng.randrange(30))
        for _ in range(60)
    ]
    captures = [
        (rng.choice(patterns) + "/page", rng.randrange(-2, 33)) for _ in range(400)
    ]

    def compute_expected_match(url, minute):
        sorted_entries = sorted(
            changelog, key=lambda entry: (entry[3], actions.index(entry[2]))
        )
        state = {
            (name, pattern): action
            for name, pattern, action, effective_minute in sorted_entries
            if effective_minute <= minute
        }
        active_matches = [
            (pattern.count("."), pattern.count("/"), action == "block", name, pattern)
            for (name, pattern), action in state.items()
            if action != "remove" and f".{pattern}/" in f".{url}"
        ]
        return max(active_matches)[2:] if active_matches else (False, None, None)

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = flag_blocked_captures(
            make_captures_df(spark, *captures), make_entries_df(spark, *changelog)
        )
        actual = collect_sorted_rows(
            flagged_df, "id", "blocked", "list_name", "pattern"
        )
    assert actual == [
        (capture_id, *compute_expected_match(*capture))
        for capture_id, capture in enumerate(captures)
    ]


def test_handles_empty_lists_and_empty_captures(spark):
    assert collect_sorted_rows(
        flag_blocked_captures(
            make_captures_df(spark, ("a.example", 0)), make_entries_df(spark)
        ),
        "blocked",
    ) == [(False,)]
    assert (
        flag_blocked_captures(
            make_captures_df(spark),
            make_entries_df(spark, ("a", "a.example", "block", 0)),
        ).count()
        == 0
    )
