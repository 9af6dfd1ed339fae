"""Small synthetic dataset with edge cases, nulls, ties, duplicates and names that need escaping."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.rules import (
    REFUND_FIELDS,
    REGISTRATION_FIELDS,
    SALE_FIELDS,
    SALE_V2_FIELDS,
    validate_document,
    document,
    with_envelope,
)
from tests.edge_cases import VALID_VALUES, INVALID_VALUES, SALES_BY_VERDICT
from tests.support import (
    DELIVERY_SCHEMA,
    UTC_TIMESTAMP,
    make_arrow_table,
    delivery,
    make_event,
    make_registration,
    make_sale,
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INTEGER": pa.int64(),
    "FLOAT": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": UTC_TIMESTAMP,
}
_FIELD_STRUCT = pa.struct(dict.fromkeys(["name", "type", "mode"], pa.string()))
_CATALOGUE_SCHEMA = pa.schema(
    {"schema_key": pa.string(), "field_list": pa.list_(_FIELD_STRUCT)}
)
_LAUNCH_FLAG_FIELDS = dict.fromkeys(
    ["schema_key", "subscription", "dataset", "target_table", "time_zone"], pa.string()
)
_DEAD_LETTER_FIELDS = {
    "message_id": pa.int64(),
    "subscription": pa.string(),
    "publish_time": UTC_TIMESTAMP,
    "replay_of": pa.int64(),
}
TABLE_SCHEMAS = {
    "sale_messages": DELIVERY_SCHEMA,
    "registration_messages": DELIVERY_SCHEMA,
    "other_messages": DELIVERY_SCHEMA,
    "dead_letters": pa.schema(
        _DEAD_LETTER_FIELDS | {"attempts": pa.int32(), "payload": pa.binary()}
    ),
    "sale_archive": pa.schema(
        {"file_id": pa.int64(), "exported_at": UTC_TIMESTAMP, "content": pa.binary()}
    ),
    "stored_sales": pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in SALE_FIELDS.items()}
    ),
    "stored_registrations": pa.schema(
        {
            name: _ARROW_TYPES[type_name]
            for name, type_name in REGISTRATION_FIELDS.items()
        }
    ),
    "schema_catalogue": _CATALOGUE_SCHEMA,
    "catalogue_refresh": _CATALOGUE_SCHEMA,
    "consumer_launches": pa.schema({"launch_id": pa.int64()} | _LAUNCH_FLAG_FIELDS),
}

# One field per type, with names that collide with the library's own columns and SQL keywords.
DEVICE_FIELDS = dict(
    verdict="STRING",
    order="INTEGER",
    payload="FLOAT",
    row="BOOLEAN",
    members="DATE",
    NULL="TIMESTAMP",
)
SPECIAL_CHARS_NAME = "../it's ${env:HOME}\\ {é}*=%41"

_START_TIME = datetime(2024, 3, 3, 21, tzinfo=UTC)
_ORDERING_KEYS = [None, "", "guest", "guest", "guest", "Guest", "u-1", "u-2"]
_PRODUCERS = [None, "", "till", "till", "till", "Till", "till ", "caisse-été"]
_TRANSACTION_IDS = [
    "null",
    '""',
    '"pending"',
    "7",
    '"7"',
    *(f'"t-{number}"' for number in range(25)),
]


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to the folder as Parquet, using an empty table for any not provided."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_catalogue_entry(
    schema_key: str, fields: dict[str, str | None], required: tuple[str, ...] = ()
) -> tuple:
    modes = {name: "REQUIRED" if name in required else "required" for name in fields}
    return schema_key, [
        {"name": name, "type": type_name, "mode": modes[name]}
        for name, type_name in fields.items()
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    edge_case_sales = [
        payload for payloads in SALES_BY_VERDICT.values() for payload in payloads
    ]
    rebuild_boundary_times = [
        datetime(2024, 1, 27, tzinfo=UTC) + timedelta(days=days)
        for days in (0, 2, 8, 9)
    ]
    historical_sales = [
        _random_sale(rng, rng.choice(rebuild_boundary_times)) for _ in range(40)
    ]
    registrations = [_random_registration(rng) for _ in range(60)]
    sales = [_random_sale(rng, _random_timestamp(rng)) for _ in range(200)]
    other_payloads = {
        "device_report_subscription": _make_device_reports(),
        "refund_issued_subscription": [_random_refund(rng) for _ in range(30)]
        + sales[:3]
        + registrations[:2],
        "heartbeat_subscription": [
            make_event("heartbeat", _random_timestamp(rng)) for _ in range(5)
        ]
        + _make_nested_payloads(),
        f"{SPECIAL_CHARS_NAME}_subscription": edge_case_sales[::5],
        "": [sales[0], None],
    }
    return {
        "sale_messages": _make_deliveries(
            rng,
            "sale_complete_subscription",
            sales
            + edge_case_sales
            + _make_repairable_payloads()
            + _make_wrapped_payloads(),
        ),
        "registration_messages": _make_deliveries(
            rng, "registration_subscription", registrations + edge_case_sales[:25]
        ),
        "other_messages": [
            row
            for name, payloads in other_payloads.items()
            for row in _make_deliveries(rng, name, payloads)
        ],
        "dead_letters": _make_dead_letters(
            rng, [None, b"", *sales[:4], *edge_case_sales[-30:]]
        ),
        "sale_archive": _make_archive_files(
            rng, historical_sales, [payload for payload in edge_case_sales if payload]
        ),
        "stored_sales": _make_stored_rows(
            rng,
            historical_sales[10:]
            + sales[:20]
            + [make_sale(datetime(2024, 2, 1, tzinfo=UTC))],
            SALE_FIELDS,
        ),
        "stored_registrations": _make_stored_rows(
            rng, registrations[:30], REGISTRATION_FIELDS
        ),
        **_make_config_tables(),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid so that ties and exact one-hour and one-day gaps are common."""
    hours = rng.choice([0, 0, 0, 24, 168, 192]) + rng.randrange(7)
    return _START_TIME + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1, 30_000_000])
    )


def _random_sale(rng: random.Random, event_time: datetime) -> bytes:
    v2_fields = {
        "currency": '"EUR"',
        "quantity": rng.choice(["2", "null", "0.5"]),
        "event_version": "2",
    }
    extra_fields = rng.choice([{}, {}, v2_fields])
    return make_sale(
        event_time,
        user_id=rng.choice(
            [
                "null",
                '""',
                '"a"',
                '"A"',
                '"é"',
                '"e\\u0301"',
                '"\\uffff"',
                '"\U0001f600"',
            ]
        ),
        transaction_id=rng.choice(_TRANSACTION_IDS),
        column_1=rng.choice(["null", "-2.5", "0.0", "-0e0", "10", '"10.0"']),
        column_3=rng.choice(["null", "true", '"false"']),
        **extra_fields,
    )


def _random_registration(rng: random.Random) -> bytes:
    text = rng.choice(["null", '""', '"null"', '" "', json.dumps("long " * 50_000)])
    return make_registration(
        _random_timestamp(rng),
        string_2=text,
        integer_1=rng.choice(["7", '"7"', "null"]),
    )


def _random_refund(rng: random.Random) -> bytes:
    transaction_id = rng.choice([*_TRANSACTION_IDS[:7], '"lost"', '"unknown"', "5"])
    values = {
        "user_id": '"a"',
        "transaction_id": transaction_id,
        "amount": "3",
        "approved": "null",
        "settle_on": "null",
    }
    return make_event("refund_issued", _random_timestamp(rng), **values)


def _make_device_reports() -> list[bytes]:
    return [
        make_event(
            "device_report", **(dict.fromkeys(DEVICE_FIELDS, "null") | {name: literal})
        )
        for name, type_name in DEVICE_FIELDS.items()
        for literal in (*VALID_VALUES[type_name], *INVALID_VALUES[type_name])
    ]


def _make_repairable_payloads() -> list[bytes]:
    return [
        make_sale(
            event_timestamp='"1709294400000"',
            event_version='"1"',
            date='"2024/03/01"',
            transaction_id='"lost"',
        ),
        make_sale(event_timestamp="1e14", event_version='"0"', transaction_id='"lost"'),
        make_sale(event_timestamp="1000000000000", user_id=None, transaction_id="5"),
        make_sale(event_timestamp='"1e999"', event_version='"v1"', date='["/"]'),
    ]


def _make_wrapped_payloads() -> list[bytes]:
    encoded = make_sale().decode()
    for _ in range(6):
        encoded = json.dumps([encoded, " 1 ", "1 2", [], None])
    nested = [b"[" * depth + make_sale() + b"]" * depth for depth in (120, 1200)]
    double_encoded = (
        json.dumps(["x", nested[1].decode()]).encode(),
        json.dumps(nested[1].decode()).replace("[", "\\u005b").encode(),
    )
    return [
        encoded.encode(),
        *nested,
        *double_encoded,
        b'"\\u005b[]]"',
        b'"\\"x\\""',
        b' [{"a":[1]},"null",[[2],3],""]',
    ]


def _make_nested_payloads() -> list[bytes]:
    payloads = [
        make_event(
            "heartbeat", deep='{"a":[' * repeats + '1.0,{"~/":7}' + "]}" * repeats
        )
        for repeats in (70, 600)
    ]
    payloads += [
        b"[" * 1200 + b"]" * 1200,
        b"9" * 1001,
        *SALES_BY_VERDICT["accepted"][-6:],
    ]
    edge_case_fields = {
        "a/b~c": '{"~*":[1,1,"1",[null,{}]],"":{"k":1,"k":[]}}',
        "": "0",
        "DATE": "null",
        "date ": "7",
    }
    return [
        *payloads,
        make_event("heartbeat", **edge_case_fields),
        make_event("zero", event_version="0"),
    ]


def _make_deliveries(
    rng: random.Random, subscription: str, payloads: list
) -> list[tuple]:
    """Build shuffled delivery rows for the payloads, including republished and redelivered duplicates."""
    rows = [
        delivery(
            message_id,
            payload,
            _random_timestamp(rng),
            subscription,
            rng.choice(_ORDERING_KEYS),
            rng.choice(_PRODUCERS),
        )
        for message_id, payload in enumerate(
            payloads + rng.choices(payloads, k=len(payloads) // 8), -3
        )
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _make_dead_letters(rng: random.Random, payloads: list) -> list[tuple]:
    def make_dead_letter(message_id: int, minute: int, replay_of: int | None) -> tuple:
        subscription = rng.choice(
            [
                "sale_complete_subscription",
                f"{SPECIAL_CHARS_NAME}_subscription",
                "unread",
            ]
        )
        attempts = rng.choice([None, 1, 2**31 - 1])
        return (
            message_id,
            subscription,
            _START_TIME + timedelta(minutes=minute),
            replay_of,
            attempts,
            rng.choice(payloads),
        )

    replay_chain = [make_dead_letter(i, i, i - 1) for i in range(1, 20)]
    random_replays = [
        make_dead_letter(i, rng.randrange(25), rng.choice([None, i, *range(40)]))
        for i in range(20, 60)
    ]
    return replay_chain + random_replays + replay_chain[::4]


def _make_archive_files(
    rng: random.Random, sales: list[bytes], edge_cases: list[bytes]
) -> list[tuple]:
    discarded = SALES_BY_VERDICT["bad_version"]
    contents = [
        b"",
        b"\n \t\r\n",
        sales[0] + b"\r" + sales[1],
        b"\n".join(edge_cases),
        b"\r\n\n".join(sales + discarded),
    ]
    contents += [
        b"\n".join(rng.choices(sales + edge_cases[:8], k=5)) + b"\n" for _ in range(8)
    ]
    return [
        (file_id, _START_TIME, content)
        for file_id, content in enumerate(contents + contents[4:6])
    ]


def _make_stored_rows(
    rng: random.Random, payloads: list[bytes], fields: dict[str, str]
) -> list[tuple]:
    """Build typed rows, including some duplicates and some with the wrong partition date."""
    rows = [
        validate_document(document(payload), fields).row
        for payload in payloads + payloads[::6]
    ]
    return [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([0, 0, 0, 0, -1, 400])))
        for row in rows
    ]


def _make_config_tables() -> dict[str, list[tuple]]:
    shared_entries = [
        make_catalogue_entry(
            "sale_complete_v1", SALE_FIELDS, required=("user_id", "column_1")
        ),
        make_catalogue_entry(
            "registration_v1", REGISTRATION_FIELDS, required=("string_2",)
        ),
        make_catalogue_entry(
            "device_report_v1", with_envelope(**DEVICE_FIELDS), required=("NULL", "row")
        ),
        make_catalogue_entry("audit", with_envelope(user_id="STRING")),
        make_catalogue_entry(
            f"{SPECIAL_CHARS_NAME}_v1", with_envelope(user_id="INTEGER")
        ),
        make_catalogue_entry("twins_v1", with_envelope(plan="STRING", Plan="STRING")),
        ("blank_v1", [None]),
        ("absent_v1", None),
    ]
    current_entries = [
        make_catalogue_entry("sale_complete_v2", SALE_V2_FIELDS),
        make_catalogue_entry("heartbeat_v1", with_envelope()),
        make_catalogue_entry("zero_v0", with_envelope()),
    ]
    refreshed_entries = [
        make_catalogue_entry(
            "sale_complete_v2", dict(reversed(SALE_V2_FIELDS.items()))
        ),
        make_catalogue_entry("heartbeat_v1", with_envelope(load=None)),
        make_catalogue_entry("refund_issued_v1", REFUND_FIELDS),
    ]
    launches = [
        (5, "sale_complete_v1", None, None, None, "Asia/Kolkata"),
        (-1, "sale_complete_v1", None, None, None, "utc"),
        (6, "sale_complete_v2", None, "lake", "sale_complete_v1", None),
        (7, "audit", "", "", SPECIAL_CHARS_NAME, "EST"),
        (8, "audit", None, None, None, "+01:00"),
        (9, "twins_v1", None, None, None, None),
        (10, "sale_complete_v1", None, None, "taipei", "ROC"),
    ]
    return {
        "schema_catalogue": shared_entries + current_entries,
        "catalogue_refresh": shared_entries + refreshed_entries,
        "consumer_launches": launches,
    }
