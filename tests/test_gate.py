"""Tests for validation verdicts and type conversion against a single schema and a catalogue."""

import json
from datetime import UTC, datetime
from zoneinfo import available_timezones

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from eventsluice import Catalogue, EventSchema, accepted, classify, rejected
from eventsluice.functions.times import day_of, is_zone
from eventsluice.operators.gate import fail_on_errors
from eventsluice.operators.pairs import classify_pairs
from eventsluice.operators.payloads import decode_payloads
from eventsluice.shipped import SALE_COMPLETE_V1
from eventsluice.verdicts import DISCARD_VERDICTS, REJECT_VERDICTS, VERDICTS
from tests.brute_force.rules import (
    TYPES,
    validate_document,
    to_local_date,
    document,
    with_envelope,
)
from tests.edge_cases import (
    VALID_VALUES,
    INVALID_VALUES,
    SALES_BY_VERDICT,
    make_sale_with,
)
from tests.support import (
    DELIVERY_SCHEMA,
    make_arrow_table,
    assert_same_rows,
    make_deliveries_df,
    delivery,
    make_event,
    collect_rows,
    make_sale,
    settings_of,
)

EDGE_SALES = [
    (payload, verdict)
    for verdict, payloads in SALES_BY_VERDICT.items()
    for payload in payloads
]


def under_catalogue(deliveries, schema):
    return classify_pairs(deliveries, Catalogue.of(schema))


parametrize_classifiers = pytest.mark.parametrize("gate", [classify, under_catalogue])


@parametrize_classifiers
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases_get_expected_verdicts(spark, gate, ansi):
    assert tuple(SALES_BY_VERDICT) == VERDICTS
    with settings_of(spark, {"spark.sql.ansi.enabled": ansi}):
        classified = gate(
            make_deliveries_df(spark, (payload for payload, _ in EDGE_SALES)),
            SALE_COMPLETE_V1,
        )
        assert_same_rows(classified.select("payload", "verdict"), EDGE_SALES)


@pytest.mark.parametrize("type_name", TYPES)
def test_values_are_cast_or_rejected_by_declared_type(spark, type_name):
    schema = EventSchema.with_body("sale_complete_v1", value=type_name)
    valid_values = VALID_VALUES[type_name]
    invalid_values = INVALID_VALUES[type_name]
    deliveries = make_deliveries_df(
        spark,
        (
            make_event("any", value=literal)
            for literal in (*valid_values, *invalid_values)
        ),
    )
    outcomes = [("accepted", value) for value in valid_values.values()] + [
        ("type_mismatch", None)
    ] * len(invalid_values)
    expected = [(message_id, *outcome) for message_id, outcome in enumerate(outcomes)]
    assert_same_rows(
        classify(deliveries, schema).select("message_id", "verdict", "row.value"),
        expected,
    )
    assert_same_rows(
        under_catalogue(deliveries, schema).select("message_id", "verdict"),
        [row[:2] for row in expected],
    )


@parametrize_classifiers
def test_reject_reports_first_invalid_field_and_value(spark, gate):
    expected = [
        (b"[]", "not_object", None, None),
        (make_sale_with(date=None, column_1=None), "missing_field", "column_1", None),
        (make_sale_with(event_version="1.0"), "bad_version", "event_version", "1.0"),
        (
            make_sale_with(event_version="1" + "0" * 18 + ".0"),
            "bad_version",
            "event_version",
            "1" + "0" * 18 + ".0",
        ),
        (
            make_sale_with(event_version=str(2**64)),
            "bad_version",
            "event_version",
            str(2**64),
        ),
        (make_sale_with(event_name="null"), "name_not_string", "event_name", "null"),
        (
            make_sale_with(date='"2024-01-02"'),
            "date_mismatch",
            "date",
            "2024-01-02 != 2024-01-01",
        ),
        (
            make_sale_with(column_3='"é"', column_1='"12,50"'),
            "type_mismatch",
            "column_1",
            '"12,50"',
        ),
    ]
    rejects = rejected(
        gate(
            make_deliveries_df(spark, [make_sale(), *(row[0] for row in expected)]),
            SALE_COMPLETE_V1,
        )
    )
    assert_same_rows(
        rejects.select("payload", "verdict", "field", "offending_value"), expected
    )


@pytest.mark.parametrize(
    ("zone", "moment", "day"),
    [
        ("America/New_York", datetime(2024, 3, 10, 4, 30, tzinfo=UTC), "2024-03-09"),
        ("America/New_York", datetime(2024, 3, 11, 4, 30, tzinfo=UTC), "2024-03-11"),
        ("Asia/Kolkata", datetime(2024, 3, 10, 18, 30, tzinfo=UTC), "2024-03-11"),
    ],
)
def test_time_zone_shifts_day_boundary(spark, zone, moment, day):
    deliveries = make_deliveries_df(
        spark,
        (
            make_sale(moment, date=f'"2024-03-{day_of_month:02}"')
            for day_of_month in (9, 10, 11)
        ),
    )
    assert collect_rows(
        accepted(classify(deliveries, SALE_COMPLETE_V1, zone)).selectExpr(
            "string(date)"
        )
    ) == [(day,)]


def test_spark_supports_every_accepted_time_zone(spark):
    zones = sorted(filter(is_zone, available_timezones()))
    date_exprs = ", ".join(
        day_of("TIMESTAMP'2024-03-01 17:00:00Z'", zone) for zone in zones
    )
    timestamp = datetime(2024, 3, 1, 17, tzinfo=UTC)
    assert spark.sql(f"SELECT array({date_exprs})").first()[0] == [
        to_local_date(timestamp, zone) for zone in zones
    ]


def test_unknown_time_zone_fails_fast(spark):
    with pytest.raises(ValueError, match="IANA"):
        classify(make_deliveries_df(spark, []), SALE_COMPLETE_V1, "Harbour/Nowhere")


def test_fail_mode_does_not_raise_on_discard_verdicts(spark):
    payloads = [
        SALES_BY_VERDICT[verdict][0] for verdict in (*DISCARD_VERDICTS, "accepted")
    ]
    assert (
        fail_on_errors(
            classify(make_deliveries_df(spark, payloads), SALE_COMPLETE_V1)
        ).count()
        == 5
    )


@pytest.mark.parametrize(
    "verdict",
    [verdict for verdict in REJECT_VERDICTS if verdict not in DISCARD_VERDICTS],
)
def test_fail_mode_raises_even_if_only_accepted_rows_are_read(spark, verdict):
    classified = classify(
        make_deliveries_df(spark, [make_sale(), SALES_BY_VERDICT[verdict][0]]),
        SALE_COMPLETE_V1,
    )
    with pytest.raises(SparkRuntimeException, match=verdict):
        accepted(fail_on_errors(classified)).count()


def test_wide_schema_preserves_field_order_across_validation_steps(spark):
    field_names = [f"field_{i}" for i in range(30)]
    schema = EventSchema.with_body(
        "sale_complete_v1", **dict.fromkeys(field_names, "INTEGER")
    )
    valid_values = {name: str(i) for i, name in enumerate(field_names)}
    overrides = [
        {},
        {"field_29": "[]", "field_7": "0.5", "field_8": "true"},
        {"field_28": None, "field_20": None},
    ]
    classified = classify(
        make_deliveries_df(
            spark,
            (make_event("wide", **(valid_values | override)) for override in overrides),
        ),
        schema,
    )
    expected = [(None, ""), ("field_7", "field_7,field_8,field_29"), ("field_20", "")]
    assert_same_rows(classified.select("field", "misfit_fields"), expected)
    assert collect_rows(accepted(classified))[0][3:-1] == tuple(range(30))


def test_large_catalogue_validates_wide_and_narrow_schemas(spark):
    bodies = [
        {f"field_{j}": TYPES[j % 3] for j in range(1 + i % 25)} for i in range(300)
    ]
    catalogue = Catalogue.of(
        *(EventSchema.with_body(f"e{i}_v1", **body) for i, body in enumerate(bodies))
    )
    deliveries, expected = [], []
    for i, body in enumerate(bodies):
        last_field = list(body)[-1]
        for literal, verdict in {
            "1": "accepted",
            "[]": "type_mismatch",
            None: "missing_field",
        }.items():
            payload = make_event(
                "any", **(dict.fromkeys(body, "1") | {last_field: literal})
            )
            deliveries.append(delivery(0, payload, subscription=f"e{i}_subscription"))
            expected.append(
                (f"e{i}_v1", verdict, None if verdict == "accepted" else last_field)
            )
    pairs = classify_pairs(
        spark.createDataFrame(make_arrow_table(deliveries, DELIVERY_SCHEMA)), catalogue
    )
    assert_same_rows(pairs.select("schema_key", "verdict", "field"), expected)


def test_decode_reports_invalid_byte_offset_after_long_prefix(spark):
    valid_prefix = "aé€\U0001f600".encode() * 100_000
    decoded = decode_payloads(make_deliveries_df(spark, [valid_prefix + b"\x80"]))
    assert collect_rows(decoded.select("valid", "bad_offset")) == [
        (False, len(valid_prefix))
    ]


_BODY = {f"any_{type_name.lower()}": type_name for type_name in TYPES}
_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,22})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
_TIMES = st.from_regex(
    r"[0-9]{4}-[01][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-6][0-9]:[0-6][0-9](\.[0-9]{1,7})?(Z|[+-]0[0-9]:[0-6][05])?)?",
    fullmatch=True,
)
_TEXTS = st.one_of(
    st.text(), _NUMBERS, _TIMES, st.datetimes().map(str), st.dates().map(str)
).map(json.dumps)
_VALUES = st.one_of(
    _NUMBERS,
    _TEXTS,
    st.floats(-7e10, 3e11).map(repr),
    st.sampled_from(["true", "null", "[]", "{}"]),
)


@st.composite
def _payloads(draw):
    """Generate a synthetic event payload with one arbitrary value, occasionally corrupting a few bytes."""
    field = draw(
        st.sampled_from([*list(_BODY)[1:], "event_version", "event_timestamp", "date"])
    )
    payload = make_event(
        "any",
        **(
            dict.fromkeys(_BODY, "null")
            | {"any_string": draw(_TEXTS), field: draw(_VALUES)}
        ),
    )
    if draw(st.integers(0, 4)):
        return payload
    offset = draw(st.integers(0, len(payload)))
    return (
        payload[:offset]
        + draw(st.binary(max_size=2))
        + payload[offset + draw(st.integers(0, 2)) :]
    )


def test_arbitrary_payloads_agree_with_brute_force(spark):
    payloads = []

    # Collect the examples first, since running one Spark job per example would take minutes.
    @settings(
        max_examples=1500,
        deadline=None,
        derandomize=True,
        database=None,
        phases=[Phase.generate],
    )
    @given(_payloads())
    def collect_examples(payload):
        payloads.append(payload)

    collect_examples()
    schema = EventSchema.with_body("sale_complete_v1", **_BODY)
    deliveries = make_deliveries_df(spark, payloads)
    outcomes = [
        validate_document(document(payload), with_envelope(**_BODY))
        for payload in payloads
    ]
    expected = [(payload, *outcome[:2]) for payload, outcome in zip(payloads, outcomes)]
    for classifier in (classify, under_catalogue):
        assert_same_rows(
            classifier(deliveries, schema).select("payload", "verdict", "field"),
            expected,
        )
    assert_same_rows(
        accepted(classify(deliveries, schema)),
        [outcome.row for outcome in outcomes if outcome.accepted],
    )
