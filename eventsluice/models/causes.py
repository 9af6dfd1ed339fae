"""Cluster rejected messages by likely root cause, so that each producer bug is investigated once.

A bug produces the same symptom in every affected payload, regardless of its other content. Each failure
is reduced to a signature and messages are grouped by signature, with no pairwise payload comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.json_values import MEMBERS_TYPE, JsonValue
from eventsluice.functions.outcomes import verdict_to_step
from eventsluice.functions.sql import first_match, let, literal, literals, struct
from eventsluice.functions.utf8 import valid_prefix_length
from eventsluice.operators.frames import (
    add_columns,
    add_columns_evaluated_once,
    summarize,
)
from eventsluice.operators.pairs import with_validation_results
from eventsluice.schema import EventSchema

_SIGNATURE_COLUMNS = ("verdict", "field", "symptom")

# Patterns for encoding errors, matched against the hex bytes starting at the first invalid one.
_BYTE_SYMPTOMS = {
    r"^(FFFE|FEFF)": "UTF-16 text",
    r"^ED[AB]": "encoded surrogate",
    r"^(C[01][89AB]|E0[89]|F08)": "overlong form",
    r"^[C-F].([89AB].){0,2}$": "ends inside a character",
    r"^[C-F].[0-7]": "single-byte encoding",
}

# Patterns for common JSON syntax errors.
_SYNTAX_SYMPTOMS = {
    r"\A\s*\z": "empty payload",
    r"\A\x{FEFF}": "byte-order mark",
    r"\A\s*[^\s{\[\"]": "not JSON at all",
    r"\A\s*\{\s*'": "single quotes",
    r"[:,\[]\s*-?(NaN|Infinity)\s*[,}\]]": "bare NaN or Infinity",
    r",\s*[}\]]\s*\z": "trailing comma",
    r"[^\s}\]]\s*\z": "cut off",
    r"[^\s{\[,:\"][\x00-\x1F][^\s}\]]": "raw control character",
    r":\s*-?0[0-9]+\s*[,}]": "leading zero",
}


def label_causes(deliveries: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Keep the deliveries that no schema accepts, and add ``verdict``, ``field``, ``symptom`` and ``cluster_id``.

    The cause comes from the subscription's schema version under which the message passes the most validation
    steps. If there is no schema, the envelope is still validated. Cluster ids are stable across runs.
    """
    # A subscription with a schema never has an empty name, so "" is a safe fallback key for all the others.
    schemas_by_subscription = group_by_subscription(catalogue) | {
        "": [EventSchema.with_body("envelope")]
    }
    validated = with_validation_results(
        deliveries,
        schemas_by_subscription,
        f"IF(subscription IN ({literals(schemas_by_subscription)}), subscription, '')",
    )
    ranked_finding = struct(
        step=verdict_to_step("found.finding.verdict"),
        older="-index",
        finding="found.finding",
    )
    rejected = (
        add_columns_evaluated_once(
            validated,
            furthest=f"array_max(transform(findings, (found, index) -> {ranked_finding})).finding",
        )
        .selectExpr(
            "* EXCEPT (furthest)", "furthest.*", "members[furthest.field] AS blamed"
        )
        .filter("verdict != 'accepted'")
    )
    with_symptoms = add_columns_evaluated_once(
        rejected, symptom=_symptom_expr(JsonValue.of("blamed"))
    )
    return add_columns(
        with_symptoms, cluster_id=f"xxhash64({', '.join(_SIGNATURE_COLUMNS)})"
    ).select(*deliveries.columns, *_SIGNATURE_COLUMNS, "cluster_id")


def _symptom_expr(invalid_value: JsonValue) -> str:
    invalid_bytes = f"hex(substr(payload, {valid_prefix_length('payload')} + 1, 4))"
    document = JsonValue.of("try_parse_json(string(payload))")
    days_ahead = "datediff(envelope.date, envelope.event_day)"
    symptoms_by_verdict = {
        "invalid_utf8": let(
            "bytes",
            invalid_bytes,
            _first_matching_symptom("bytes", _BYTE_SYMPTOMS, "stray byte"),
        ),
        "malformed_json": first_match(
            [
                ("payload IS NULL", "'no payload'"),
                (f"{document.variant} IS NOT NULL", "'trailing text'"),
            ],
            _first_matching_symptom(
                "string(payload)", _SYNTAX_SYMPTOMS, "other syntax error"
            ),
        ),
        "not_object": f"concat('top-level ', {document.kind})",
        "missing_field": first_match(
            [
                (
                    "exists(map_keys(members), key -> lower(trim(key)) = lower(field))",
                    "'key misspelt'",
                ),
                (
                    f"exists(map_values(members), v -> try_cast(v AS {MEMBERS_TYPE})[field] IS NOT NULL)",
                    "'key nested'",
                ),
            ],
            "'key absent'",
        ),
        "timestamp_out_of_range": f"IF({invalid_value.number} BETWEEN 1e12 AND 1e14, 'milliseconds', 'beyond the calendar')",
        "date_mismatch": first_match(
            [
                (f"{days_ahead} = 1", "'a day ahead'"),
                (f"{days_ahead} = -1", "'a day behind'"),
            ],
            "'days apart'",
        ),
    }
    default_symptom = f"""coalesce(concat('string like "', {_text_shape(invalid_value.string)}, '"'), {invalid_value.kind})"""
    return first_match(
        (
            (f"verdict = '{verdict}'", symptom)
            for verdict, symptom in symptoms_by_verdict.items()
        ),
        default_symptom,
    )


def _first_matching_symptom(text: str, symptoms: dict[str, str], default: str) -> str:
    cases = (
        (f"{text} RLIKE {literal(pattern)}", literal(name))
        for pattern, name in symptoms.items()
    )
    return first_match(cases, literal(default))


def _text_shape(text: str) -> str:
    """Return SQL that replaces each run of digits with ``9`` and each run of words with ``a``."""
    words_pattern = literal(r"\p{L}[\p{L}\p{M} ]*")
    return (
        f"regexp_replace(regexp_replace({text}, {words_pattern}, 'a'), '[0-9]+', '9')"
    )


def summarize_causes(
    deliveries: DataFrame, dead_letters: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Summarize live and dead-lettered messages by cause: counts, top producer, time range and an example."""
    live = deliveries.selectExpr(
        "subscription",
        "message_id",
        "publish_time",
        "payload",
        "producer",
        "false AS parked",
    )
    dead_lettered = dead_letters.selectExpr(
        "subscription", "message_id", "publish_time", "payload", "NULL", "true"
    )
    messages = (
        label_causes(live.union(dead_lettered), catalogue).drop("payload").distinct()
    )
    per_producer = summarize(
        messages,
        "cluster_id",
        *_SIGNATURE_COLUMNS,
        "producer",
        messages="count(*)",
        dead_letters="count_if(parked)",
        example="min(struct(publish_time, subscription, message_id, parked))",
        last_seen="max(publish_time)",
    )
    return summarize(
        per_producer,
        "cluster_id",
        *_SIGNATURE_COLUMNS,
        messages="sum(messages)",
        dead_letters="sum(dead_letters)",
        producers="count(producer)",
        top_producer="min_by(producer, struct(-messages, producer)) FILTER (WHERE producer IS NOT NULL)",
        top_producer_share="max(messages) FILTER (WHERE producer IS NOT NULL) / sum(messages)",
        first_seen="min(example).publish_time",
        last_seen="max(last_seen)",
        example_subscription="min(example).subscription",
        example_id="min(example).message_id",
        example_parked="min(example).parked",
    )
