"""Edge-case payloads for the message format. All are synthetic, and many are deliberately malformed."""

from datetime import UTC, date, datetime

from tests.support import make_sale

VALID_SALE = make_sale(datetime(2024, 1, 1, 0, 0, 7, 500_000, tzinfo=UTC))


def make_sale_with(**overrides: str | None) -> bytes:
    return make_sale(
        **({"event_timestamp": "1704067207.5", "date": '"2024-01-01"'} | overrides)
    )


def make_sale_variants(field: str, *raw_values: str) -> list[bytes]:
    return [make_sale_with(**{field: raw_value}) for raw_value in raw_values]


SALES_BY_VERDICT = {
    "invalid_utf8": [
        VALID_SALE + b"\xff",
        b'"\xc0\x80"',
        b'"\xed\xa0\x80"',
        b'"\xf4\x90\x80\x80"',
        b'"\xc3\xa9\xe2\x82',
    ],
    "malformed_json": [
        *(None, b"", b" ", b"1,2", b"[1", b'"open', b"]", b"{},{}", b"/* */{}"),
        *(
            VALID_SALE[:-1],
            VALID_SALE[:-1] + b",}",
            b"\xef\xbb\xbf" + VALID_SALE,
            VALID_SALE.replace(b'"', b"'"),
            b"\x0c" + VALID_SALE,
        ),
        *(
            VALID_SALE + suffix
            for suffix in (b" x", b"]", b",1]", b",", b"\x00", VALID_SALE, b',{"0":0}]')
        ),
        *make_sale_variants(
            "extra",
            "[" * 1200 + "]" * 1199,
            "[" * 1200 + "NaN" + "]" * 1200,
            "9" * 1001 + "٣",
        ),
        *make_sale_variants(
            "column_1",
            "NaN",
            "Infinity",
            "-Infinity",
            "01",
            "1.",
            ".5",
            "+1",
            "tru",
            '"a\tb"',
            '"\\x"',
        ),
    ],
    "not_object": [
        b"[" + VALID_SALE + b"]",
        b"null",
        b"3",
        b"2.5",
        b"true",
        b'"text"',
        b"[]",
        b"9" * 1001,
    ],
    "missing_field": [
        b"{}",
        make_sale_with(user_id=None),
        make_sale_with(user_id=None, USER_ID='"8"', User_Id="1"),
        make_sale_with(user_id=None, event_version="0"),
        make_sale_with(date=None, inner='{"date":"2024-01-01"}'),
    ],
    "timestamp_not_float": [
        *make_sale_variants(
            "event_timestamp",
            "1704067207",
            '"1704067207.5"',
            "null",
            "true",
            "[1.5]",
            "1704067207500",
        ),
        make_sale_with(event_timestamp="1704067207", event_name="5"),
    ],
    "name_not_string": make_sale_variants("event_name", "5", "null", '["a"]'),
    "bad_version": [
        *make_sale_variants(
            "event_version",
            "0",
            "-1",
            "1.0",
            '"1"',
            '"true"',
            "false",
            "null",
            "99999999999999999999",
        ),
        make_sale_with(event_version="0", date='"x"'),
    ],
    "bad_date": make_sale_variants(
        "date",
        *(
            '"2024-1-1"',
            '"20240101"',
            '"2024-02-30"',
            '"0000-01-01"',
            '"2024-01-01T00:00:00"',
        ),
        *('"2024-01-01\\n"', '"2024/01/01"', '"２０２４-01-01"', "null", "20240101"),
    ),
    "timestamp_out_of_range": make_sale_variants(
        "event_timestamp",
        "1704067207500.0",
        "1e999",
        "-1e999",
        "253402300800.0",
        "-62135596800.5",
        "9" * 20,
    ),
    "date_mismatch": [
        make_sale_with(date='"2024-01-02"'),
        make_sale_with(event_timestamp="1704153600.0"),
    ],
    "type_mismatch": [
        make_sale_with(column_1='"n/a"'),
        make_sale_with(user_id="[]", column_3="1"),
        make_sale_with(column_1="1e999"),
    ],
    "accepted": [
        *(
            VALID_SALE,
            b" \t" + VALID_SALE + b"\r\n",
            make_sale_with(extra="1"),
            make_sale_with(user_id="null"),
        ),
        *make_sale_variants(
            "event_timestamp", "1704067207.0", "1.704067207e9", "1704153599.9999996"
        ),
        make_sale_with(event_timestamp="-0.5", date='"1969-12-31"'),
        make_sale_with(event_timestamp="-62135510400.0", date='"0001-01-02"'),
        make_sale_with(event_timestamp="-12219724800.0", date='"1582-10-10"'),
        make_sale_with(event_timestamp="253402128000.25", date='"9999-12-30"'),
        make_sale_with(event_name='""'),
        make_sale_with(event_name='"other"', event_version="7"),
        make_sale_with(event_version="true"),
        make_sale_with(event_version='0,"event_version":2'),
        VALID_SALE.replace(b'"date"', b'"d\\u0061te"'),
        make_sale_with(
            **{"\\ud801": "1", "?": "2", "\\ud800": '{"\\udc00":1,"\\ud800":"last"}'}
        ),
        make_sale_with(column_2='"2024-01-01T00:00:07+19:00"'),
        *make_sale_variants("extra", "[" * 999 + "]" * 999, "9" * 1001),
        make_sale_with(**{"k" * 50_001: "1.50"}),
        make_sale_with(column_1="0." + "3" * 1001, user_id="1.50"),
    ],
}


def _parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# For each declared type, raw JSON text mapped to its expected stored value.
VALID_VALUES = {
    "STRING": {
        '"a"': "a",
        '" "': " ",
        '"[1]"': "[1]",
        '"\\ud800"': "?",
        '"\\ud83d\\ude00\\u0000"': "\U0001f600\0",
        "8": "8",
        "1.50": "1.5",
        "1.0": "1",
        "100.0": "100",
        "0.00000001": "0.00000001",
        "1e3": "1000.0",
        "true": "true",
        "null": None,
    },
    "INTEGER": {
        "7": 7,
        '"7"': 7,
        '"-07"': -7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "null": None,
    },
    "FLOAT": {
        "6.55": 6.55,
        "7": 7.0,
        '"6.55"': 6.55,
        '"1e3"': 1000.0,
        "1e-999": 0.0,
        "9" * 50: 1e50,
        "null": None,
    },
    "BOOLEAN": {"true": True, '"false"': False, "null": None},
    "DATE": {
        '"2024-02-29"': date(2024, 2, 29),
        '"0001-01-01"': date(1, 1, 1),
        "null": None,
    },
    "TIMESTAMP": {
        "1704067207": _parse_utc("2024-01-01 00:00:07"),
        "1.000001": _parse_utc("1970-01-01 00:00:01.000001"),
        "1704153599.9999998": _parse_utc("2024-01-01 23:59:59.999999"),
        "-0.5": _parse_utc("1969-12-31 23:59:59.5"),
        '"2024-03-10 02:30:00"': _parse_utc("2024-03-10 02:30:00"),
        '"2024-01-01T00:00:07Z"': _parse_utc("2024-01-01 00:00:07"),
        '"2024-01-01T02:00:07.25+02:00"': _parse_utc("2024-01-01 00:00:07.25"),
        '"2024-01-01T00:00:07-00:30"': _parse_utc("2024-01-01 00:30:07"),
        '"2024-01-01T00:00:07+19:00"': _parse_utc("2023-12-31 05:00:07"),
        '"2024-01-01T00:00:07-23:59"': _parse_utc("2024-01-01 23:59:07"),
        '"9999-12-31 23:59:59.999999"': _parse_utc("9999-12-31 23:59:59.999999"),
        "null": None,
    },
}

INVALID_VALUES = {
    "STRING": ["[1]", '{"a":1}'],
    "INTEGER": [
        "9223372036854775808",
        '"9223372036854775808"',
        "1.0",
        "1.5",
        "1e2",
        '" 7"',
        '"+7"',
        '""',
        "true",
    ],
    "FLOAT": ['"NaN"', '"1d"', '".5"', '"1e999"', "1e999", "true", "[]"],
    "BOOLEAN": ['"TRUE"', '"yes"', "1"],
    "DATE": ['"2023-02-29"', '"2024"', "19723"],
    "TIMESTAMP": [
        *(
            '"2024-01-01"',
            '"00:00:07"',
            '"1704067207"',
            '"2024-01-01 25:00:00"',
            '"2024-01-01 23:59:60"',
        ),
        *(
            '"2024-02-30 00:00:00"',
            '"2024-01-01T00:00:07+0100"',
            '"2024-01-01T00:00:07.1234567"',
        ),
        *('"2024-01-01T00:00:07+24:00"', '"2024-01-01T00:00:07+01:60"'),
        *(
            '"9999-12-31T23:59:59-01:00"',
            '"0001-01-01T00:00:00+01:00"',
            "1704067207500",
            "true",
        ),
    ],
}
