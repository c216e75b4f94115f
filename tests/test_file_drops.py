"""Tests for the review, vote and trip jobs. All records, names and service responses are synthetic."""

import io
import json
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoplens.jobs.file_drops import count_vote_files, summarize_trip_files
from shoplens.jobs.labelling import Labeller
from shoplens.jobs.reviews import ReviewIndex, ReviewLake
from shoplens.operators.reviews import get_current_reviews, summarize_products
from shoplens.sources import label_service
from shoplens.sources.label_service import HttpLabelService, RetryPolicy
from tests.support import fail, collect_sorted_rows, table

VOTES_HEADER = "vote_id,city,region,candidate,party,event_time"


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def make_review(review_id, **fields) -> dict:
    return {"review_id": review_id, "product_code": "A", "rating": 3, **fields}


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merged_reviews_are_independent_of_ingestion_order(spark, tmp_path, order):
    batches = [
        [
            make_review(
                "a", event_time="2026-01-01T00:00:00.000002Z", review_text="two\nlines"
            ),
            make_review("b"),
            make_review(""),
        ],
        [
            make_review("a", event_time="2026-01-01T00:00:00Z", sentiment="mixed"),
            make_review("b", sentiment=" Positive"),
        ],
    ]
    batches[1].append(make_review("c", rating=None, sentiment="mixed"))
    lake = ReviewLake(spark, f"{tmp_path}/lake")
    for batch_id in order:
        lake.ingest(
            write_lines(
                tmp_path / f"{batch_id}.json",
                *map(json.dumps, batches[batch_id]),
                "{cut off",
            )
        )
    assert collect_sorted_rows(
        lake.current(), "review_id", "review_text", "sentiment", "status"
    ) == [
        ("a", "two\nlines", None, "waiting"),
        ("b", None, "positive", "labelled"),
        ("c", None, "mixed", "invalid"),
    ]
    assert set(collect_sorted_rows(lake.quarantine.read_all())) == {
        (json.dumps(make_review("")),),
        ("{cut off",),
    }
    assert lake.raw.read_all().count() == 4 * len(order)


def test_top_topics_break_ties_by_code_point(spark):
    topics = ["b", "B ", "z", "a", "É", " "]
    rows = [make_review(str(n), main_topic=topic) for n, topic in enumerate(topics)] + [
        make_review("x", product_code="B")
    ]
    summary_df = summarize_products(
        get_current_reviews(table(spark, "reviews", *rows, *rows))
    )
    assert collect_sorted_rows(
        summary_df, "product_code", "unlabelled", "top_topics"
    ) == [("A", 6, ["b", "a", "z"]), ("B", 1, [])]


def test_lookup_returns_published_reviews(spark, folder):
    rows = [
        make_review("a", sentiment="mixed"),
        make_review("b", sentiment="MIXED", product_code=""),
        make_review("c"),
    ]
    index = ReviewIndex(spark, folder)
    index.publish(get_current_reviews(table(spark, "reviews", *rows)))
    assert collect_sorted_rows(index.lookup("sentiment", "mixed"), "review_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(index.lookup("product", "A"), "review_id") == [("a",)]
    assert collect_sorted_rows(index.lookup("review", "c")) == []
    with pytest.raises(ValueError, match="looked up by"):
        index.lookup("customer", "1")


def test_labelling_retries_audits_calls_and_resends_only_pending_reviews(spark, folder):
    valid_response = json.dumps(
        {
            "sentiment": "Mixed",
            "main_topic": "price",
            "summary": "So so.",
            "urgency": "low",
        }
    )

    def flaky_service(text: str) -> str:
        if text == "slow":
            raise TimeoutError("no answer")
        return '{"sentiment": "ecstatic"}' if text == "odd" else valid_response

    texts = {"a": "fine", "b": "fine", "c": "slow", "d": "odd", "e": ""}
    rows = [make_review(key, review_text=text) for key, text in texts.items()]
    reviews_df = get_current_reviews(
        table(
            spark,
            "reviews",
            *rows,
            make_review("f", review_text="x", sentiment="positive"),
        )
    )
    labeller = Labeller(spark, folder)
    policy = RetryPolicy(attempts=2, first_pause_seconds=0)
    assert labeller.request(reviews_df, flaky_service, "first", 2, policy) == 5
    assert collect_sorted_rows(
        labeller.labels(reviews_df), "review_id", "sentiment", "attempts", "status"
    ) == [
        ("a", "mixed", 1, "labelled"),
        ("b", "mixed", 1, "labelled"),
        ("c", None, 2, "waiting"),
        ("d", None, 2, "waiting"),
    ]
    assert ("TimeoutError: no answer",) in collect_sorted_rows(
        labeller.audit.read_all(), "error"
    )
    assert (
        labeller.request(reviews_df, lambda text: valid_response, "second", 2, policy)
        == 2
    )
    assert collect_sorted_rows(labeller.complete(reviews_df), "review_id") == [
        (key,) for key in "abcdf"
    ]


def test_partial_failure_preserves_committed_labels(spark, folder, monkeypatch):
    valid_response = json.dumps(
        {
            "sentiment": "mixed",
            "main_topic": "price",
            "summary": "So so.",
            "urgency": "low",
        }
    )
    reviews_df = get_current_reviews(
        table(
            spark,
            "reviews",
            *[make_review(f"r{n}", review_text=f"text {n}") for n in range(30)],
        )
    )
    labeller = Labeller(spark, folder)
    writers = iter([labeller.audit.write, fail])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(labeller.audit, "write", lambda calls_df: next(writers)(calls_df))
        labeller.request(
            reviews_df, lambda text: valid_response, "first", 2, texts_per_commit=10
        )
    committed_count = labeller.audit.read_all().count()
    assert 0 < committed_count == labeller.complete(reviews_df).count() < 30
    assert (
        labeller.request(
            reviews_df, lambda text: valid_response, "second", 2, texts_per_commit=10
        )
        == 30 - committed_count
    )


def test_http_service_reads_api_key_from_environment(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(request.get_header("Authorization").encode() + request.data)

    monkeypatch.setattr(label_service, "urlopen", fake_urlopen)
    monkeypatch.setenv("LABEL_KEY", "made-up-key")
    service = HttpLabelService("https://labels.example/v1", "LABEL_KEY")
    assert service("Fine.") == 'Bearer made-up-key{"review_text": "Fine."}'
    assert service.name == "labels.example"


def test_vote_percentages_round_half_up_and_tied_leaders_all_win(spark, tmp_path):
    north_votes = [f"{n},Town,North,{'Ann' if n else 'Bo'},," for n in range(16)]
    other_votes = [
        '1,Town,,Ann,"Left, United",',
        '1, Town,,Ann ,"Left, United",',
        "1,Town,,Bo,,",
        "2,Town,, ,,",
    ]
    source = write_lines(
        tmp_path / "votes.csv", VOTES_HEADER, *north_votes, *other_votes
    )
    results = collect_sorted_rows(
        count_vote_files(spark, source, f"{tmp_path}/results")
    )
    assert [row[1:] for row in results if row[0] != "region"] == [
        ("North", "Town", "Ann", 15, Decimal("93.8"), True),
        ("North", "Town", "Bo", 1, Decimal("6.3"), False),
        ("unknown", "Town", "Ann", 1, Decimal(50), True),
        ("unknown", "Town", "Bo", 1, Decimal(50), True),
        ("", "", "Ann", 16, Decimal("88.9"), True),
        ("", "", "Bo", 2, Decimal("11.1"), False),
    ]
    assert spark.read.csv(f"{tmp_path}/results", header=True).count() == len(results)


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    source = write_lines(
        tmp_path / "votes.csv",
        VOTES_HEADER.replace("city,region", "region,city"),
        "1,R,X,Ann,,",
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="CSV header does not conform"
    ):
        count_vote_files(spark, source, f"{tmp_path}/results")


def test_trip_summary_drops_invalid_trips_and_partitions_by_unusual_city_names(
    spark, tmp_path
):
    one_hour = "2026-01-01T10:00:00Z,2026-01-01T13:00:00+02:00"
    valid_trips = [
        f"1,A/B=é,r,{one_hour},3,1.5",
        f"1, A/B=é ,r,{one_hour},3,1.5",
        f"1,A/B=é,r,{one_hour},4,0",
        f"2,007,r,{one_hour},0,2",
    ]
    valid_trips.append(",A/B=é,s,2026-01-01,2026-01-01 00:00:00,1,1")
    valid_trips.append(f"7,{'é' * 300},r,{one_hour},1,1")
    invalid_trips = [
        f"3,007,r,{one_hour},{measures}"
        for measures in ("-1,1", "1234567890,1", "1,NaN", '1,"1,5"', "1,1.", ",1")
    ]
    invalid_trips += [
        f"4,007,,{one_hour},1,1",
        "5,007,r,2026-01-02,2026-01-01,1,1",
        "6,007,r,2026,2027,1,1",
    ]
    header = "trip_id,city,route_id,start_time,end_time,passengers,distance_km"
    source = write_lines(tmp_path / "trips.csv", header, *valid_trips, *invalid_trips)
    assert collect_sorted_rows(
        summarize_trip_files(spark, source, f"{tmp_path}/routes")
    ) == [
        ("007", "r", 1, 0, 60.0, 60.0),
        ("A/B=é", "r", 2, 7, 60.0, 40.0),
        ("A/B=é", "s", 1, 1, 0.0, 40.0),
        ("é" * 300, "r", 1, 1, 60.0, 60.0),
    ]
    assert len(list(tmp_path.glob("routes/city=*"))) == 3
