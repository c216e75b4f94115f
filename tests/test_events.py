"""Tests for event decoding. All payloads, including the corrupted ones, are synthetic."""

import hashlib
import json
import random
from datetime import datetime

from shoplens.jobs.events import decode_topic, read_quarantine
from shoplens.operators import events
from tests.support import (
    NOON,
    make_action_event,
    make_timestamp,
    make_browsing_event,
    messages,
    collect_sorted_rows,
)


def decode_payloads(spark, payloads, *columns) -> list:
    rows = (
        events.decode_messages(messages(spark, payloads))
        .orderBy("msg_offset")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_expected_decode_error(payload: bytes) -> str | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            None
            if isinstance(
                json.loads(payload.decode(), parse_constant=reject_constant), dict
            )
            else "not_object"
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"


def test_classifies_malformed_messages(spark):
    cases = {
        None: ["{}", ' \n{"a": [1, {"a": 2, "a": 3}]}\r\n'],
        "empty": [None, b""],
        "bad_utf8": [b'{"a": "\xe9"}', b"\xff"],
        "not_object": ["null", "5", '"x"', "[{}]", " true"],
        "bad_json": [
            " ",
            "{",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},0] x",
            '{"a": 1,}',
            "{'a': 1}",
            '{"a": NaN}',
        ],
    }
    payloads = [payload for group in cases.values() for payload in group]
    assert decode_payloads(spark, payloads, "problem") == [
        error for error, group in cases.items() for _ in group
    ]


def test_decode_errors_match_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    original = json.dumps(
        make_browsing_event(
            "A", "é", city='x"y', credit_limit=-1.5e3, n=[0, True, None]
        ),
        ensure_ascii=False,
    )
    payloads = []
    for _ in range(4000):
        mutated = bytearray(original.encode())
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(mutated) + 1)
            mutated[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \t\n01eE.-+u/\x00\xc3', k=1
            )
        payloads.append(bytes(mutated))
    assert decode_payloads(spark, payloads, "problem") == [
        get_expected_decode_error(payload) for payload in payloads
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        {"event_id": 7, "event_type": ["x"], "product_code": 12, "city": "Oslo"},
        {
            "event_id": "",
            "event_type": "",
            "product_code": " p ",
            "city": {"name": "Oslo"},
        },
        '{"event_type": "first", "Event_Type": "other", "event_type": "l\\u0061st"}',
    ]
    assert decode_payloads(
        spark,
        payloads,
        "event_id",
        "event_type",
        "product_code",
        "city",
        "features_valid",
    ) == [
        (None, "unknown", "", "Oslo", True),
        ("", "", " p ", None, False),
        (None, "last", "", None, True),
    ]


def test_customer_ids_parse_as_64_bit_integers_quoted_or_unquoted(spark):
    values = [
        5,
        "5",
        "-007",
        2**63 - 1,
        2**63,
        str(2**63),
        5.0,
        "5.0",
        " 5",
        True,
        "guest",
        None,
    ]
    assert decode_payloads(
        spark,
        [{"customer_number": value} for value in values],
        "customer",
        "features_valid",
    ) == [
        *[(number, True) for number in (5, 5, -7, 2**63 - 1)],
        *[(None, False)] * 7,
        (None, True),
    ]
    payloads_with_both_ids = [
        {"customer_number": 1, "customer_id": 2},
        {"customer_number": "guest", "customer_id": 2},
    ]
    assert decode_payloads(spark, payloads_with_both_ids, "customer") == [1, 2]


def test_credit_limit_alias_applies_only_when_canonical_field_is_absent(spark):
    cases = [
        ({"credit_limit": 21000}, (21000.0, True)),
        ({"credit_limit": "12.50"}, (12.5, True)),
        ('{"credit_limit": 1e3}', (1000.0, True)),
        ({"creditlimit": 7}, (7.0, True)),
        ({"credit_limit": None, "creditlimit": 7}, (None, True)),
        ({"credit_limit": "unlimited", "creditlimit": 7}, (None, False)),
        ({"credit_limit": "NaN"}, (None, False)),
        ({"credit_limit": True}, (None, False)),
    ]
    assert decode_payloads(
        spark, [case for case, _ in cases], "credit_limit", "features_valid"
    ) == [row for _, row in cases]


def test_history_preserves_order_and_duplicates_and_drops_invalid_entries(spark):
    entries = [
        {"product_code": "B"},
        {"product_code": ""},
        {},
        None,
        "C",
        {"product_code": 4},
        {"PRODUCT_CODE": "D"},
    ]
    payloads = [
        {"browse_history": [*entries, {"product_code": "A"}, {"product_code": "B"}]},
        {"browse_history": {"product_code": "A"}},
        {"browse_history": '[{"product_code": "A"}]'},
        "[]",
    ]
    assert decode_payloads(spark, payloads, "history") == [
        ["B", "A", "B"],
        [],
        [],
        None,
    ]


def test_text_prefilter_keeps_unicode_escaped_keywords(spark):
    messages_df = messages(
        spark,
        [
            '{"event_type": "\\u0070urchase", "product_code": "A"}',
            '{"browse\\u005fhistory": [{"product_code": "B"}]}',
        ],
    )
    assert collect_sorted_rows(
        events.decode_product_actions(messages_df, events.PURCHASE), "product_code"
    ) == [("A",)]
    assert collect_sorted_rows(events.decode_browse_events(messages_df), "history") == [
        (["B"],)
    ]


def test_object_keys_use_utc_calendar_year_and_fall_back_to_message_metadata(spark):
    payloads = [
        {"event_id": "a/b", "event_time": "2025-01-01T00:30:00+01:00"},
        {"event_id": "", "event_time": 5},
    ]
    keyed_df = events.decode_events(messages(spark, payloads)).withColumn(
        "key", events.object_key()
    )
    assert collect_sorted_rows(keyed_df, "key", "event_ts", "used_arrival") == [
        (
            "year=2024/month=12/day=31/hour=23/a/b.json",
            datetime(2024, 12, 31, 23, 30),
            False,
        ),
        ("year=2026/month=03/day=02/hour=12/0-1.json", NOON, True),
    ]


def test_selected_product_is_determined_by_record_id_hash(spark):
    messages_df = messages(
        spark, [make_browsing_event(*"ABCDEFG", event_id=f"e{n}") for n in range(40)]
    )
    selected = dict(
        collect_sorted_rows(
            events.with_selected_product(events.decode_browse_events(messages_df)),
            "event_id",
            "selected_code",
        )
    )
    hashes = {
        f"e{n}": int(hashlib.sha256(f"42:e{n}".encode()).hexdigest()[:8], 16)
        for n in range(40)
    }
    assert selected == {
        event_id: "ABCDEFG"[hash_value % 7] for event_id, hash_value in hashes.items()
    }


def test_deduplication_keeps_first_arrival_and_all_events_without_id(spark):
    payloads = [
        ({"event_id": "a", "event_type": "later"}, make_timestamp(5)),
        ({"event_id": "a", "event_type": "earlier"}, make_timestamp(1)),
        {"event_id": ""},
        {"event_id": ""},
        {"event_id": "0-2"},
        {"event_id": "at:0:2"},
        "junk",
    ]
    deduplicated_df = events.deduplicate_events(
        events.decode_events(messages(spark, payloads))
    )
    assert collect_sorted_rows(deduplicated_df, "msg_offset", "copies") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_malformed_messages_are_quarantined_with_raw_payload(spark, folder):
    decoded_df = decode_topic(
        messages(spark, [make_action_event("purchase", "A"), b"\xff\xfe", None]),
        f"{folder}/decoded",
    )
    assert collect_sorted_rows(decoded_df, "msg_offset", "product_code") == [
        (0, "A"),
        (1, None),
        (2, None),
    ]
    quarantined_df = read_quarantine(spark, f"{folder}/decoded")
    assert collect_sorted_rows(quarantined_df) == [
        (0, 1, "bad_utf8", b"\xff\xfe"),
        (0, 2, "empty", None),
    ]
