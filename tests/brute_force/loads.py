"""Expected rows for the validation, ingestion, repair and recovery plans."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date
from zoneinfo import available_timezones

from tests.brute_force.rules import (
    DISCARD_VERDICTS,
    VERDICT_ORDER,
    REGISTRATION_FIELDS,
    SALE_FIELDS,
    SALE_V2_FIELDS,
    TYPES,
    ParseFailure,
    validate_document,
    convert,
    to_local_date,
    digest,
    document,
    exact_text,
    kind,
    source_of,
)
from tests.brute_force.tables import (
    Tables,
    validate_deliveries,
    group_by,
    get_accepted_rows,
)


def _row_if_accepted(outcome) -> tuple:
    return outcome.row if outcome.accepted else (None,) * len(SALE_FIELDS)


def decode_utf8(tables: Tables):
    for message in set(tables.registrations):
        if message.payload is None:
            yield message.message_id, None, None, None, None
            continue
        try:
            yield message.message_id, True, message.payload.decode(), len(
                message.payload.decode()
            ), None
        except UnicodeDecodeError as error:
            yield message.message_id, False, None, None, error.start


def parse_json(tables: Tables):
    for message in set(tables.rows("other_messages")):
        doc = document(message.payload)
        row_prefix = (
            message.subscription,
            message.message_id,
            doc.verdict if isinstance(doc, ParseFailure) else kind(doc),
        )
        if not (isinstance(doc, dict) and doc):
            yield *row_prefix, None, None, None, None
            continue
        for key, value in doc.items():
            number = (
                float(value)
                if kind(value) in ("integer", "float") and math.isfinite(value)
                else None
            )
            yield *row_prefix, key, kind(value), exact_text(value), number


def require_fields(tables: Tables):
    entries = tables.entries()
    for schema_key, delivery, doc, _ in tables.pairs:
        for position, name in enumerate(entries[schema_key], 1):
            if isinstance(doc, dict) and name not in doc:
                case_variants = [
                    key for key in doc if key.encode().lower() == name.encode().lower()
                ]
                yield schema_key, delivery.message_id, name, position, min(
                    case_variants, default=None
                )


def _get_sales_passing_check(tables: Tables, verdict: str):
    for sale, outcome in validate_deliveries(tables.sales, SALE_FIELDS):
        if VERDICT_ORDER.index(outcome.verdict) > VERDICT_ORDER.index(verdict):
            yield sale.message_id, document(sale.payload)


def project_fields(tables: Tables):
    def to_text(value):
        is_nested = isinstance(value, dict | list)
        return (
            json.dumps(value, separators=",:", sort_keys=True)
            if is_nested
            else convert(value, "STRING")
        )

    return [
        (message_id, *(to_text(doc[name]) for name in SALE_FIELDS))
        for message_id, doc in _get_sales_passing_check(tables, "missing_field")
    ]


def check_timestamp(tables: Tables):
    return [
        (message_id, doc["event_timestamp"])
        for message_id, doc in _get_sales_passing_check(tables, "timestamp_not_float")
    ]


def check_name(tables: Tables):
    return [
        (message_id, doc["event_name"])
        for message_id, doc in _get_sales_passing_check(tables, "name_not_string")
    ]


def check_version(tables: Tables):
    return [
        (message_id, int(doc["event_version"]))
        for message_id, doc in _get_sales_passing_check(tables, "bad_version")
    ]


def parse_iso_date(tables: Tables):
    return [
        (message_id, date.fromisoformat(doc["date"]))
        for message_id, doc in _get_sales_passing_check(tables, "bad_date")
    ]


def epoch_to_date(tables: Tables):
    for message_id, doc in _get_sales_passing_check(tables, "timestamp_out_of_range"):
        yield message_id, convert(doc["event_timestamp"], "TIMESTAMP").date()


def check_date(tables: Tables):
    return [
        (message_id, *[date.fromisoformat(doc["date"])] * 2)
        for message_id, doc in _get_sales_passing_check(tables, "date_mismatch")
    ]


def envelope_checks(tables: Tables):
    for delivery, doc in tables.objects:
        raw_timestamp = doc.get("event_timestamp")
        version = doc.get("event_version")
        event_time = (
            convert(raw_timestamp, "TIMESTAMP")
            if kind(raw_timestamp) == "float"
            else None
        )
        declared_date = convert(doc.get("date"), "DATE")
        event_date = event_time and event_time.date()
        version_ok = isinstance(version, int) and version >= 1
        flags = (
            kind(raw_timestamp) == "float",
            kind(doc.get("event_name")) == "string",
            version_ok,
        )
        yield delivery.subscription, delivery.message_id, *flags, declared_date, event_date, declared_date is not None and declared_date == event_date


def check_date_by_zone(tables: Tables):
    events = [
        (convert(doc["event_timestamp"], "TIMESTAMP"), convert(doc["date"], "DATE"))
        for _, doc in _get_sales_passing_check(tables, "timestamp_out_of_range")
    ]
    for time_zone in ("UTC", "America/New_York", "Asia/Kolkata", "Asia/Tokyo"):
        for local_date, group in group_by(
            events, lambda event: to_local_date(event[0], time_zone)
        ).items():
            counts = Counter(
                (declared_date == local_date, declared_date == event_time.date())
                for event_time, declared_date in group
            )
            match_count = counts[True, True] + counts[True, False]
            yield time_zone, local_date, match_count, len(group) - match_count, counts[
                True, False
            ], counts[False, True]


def quality_gate(tables: Tables):
    for schema_key, delivery, _, outcome in tables.pairs:
        action = (
            "load"
            if outcome.accepted
            else "discard" if outcome.verdict in DISCARD_VERDICTS else "error"
        )
        yield schema_key, delivery.message_id, outcome.verdict, action


def apply_schema(tables: Tables):
    for sale, outcome in validate_deliveries(tables.sales, SALE_FIELDS):
        if outcome.row:
            yield sale.message_id, *outcome.row, ",".join(outcome.misfits)


def ingest_sales(tables: Tables):
    return get_accepted_rows(tables.sales, SALE_FIELDS)


def ingest_registrations(tables: Tables):
    return get_accepted_rows(tables.registrations, REGISTRATION_FIELDS)


def ingest_by_key(tables: Tables):
    fields = tables.entries().get("device_report_v1")
    reports = [
        row
        for row in tables.rows("other_messages")
        if row.subscription == "device_report_subscription"
    ]
    for row in get_accepted_rows(reports, fields) if fields else []:
        values = dict(zip(fields, row))
        for position, (name, declared_type) in enumerate(fields.items(), 1):
            typed_values = (
                values[name] if declared_type == type_name else None
                for type_name in TYPES
            )
            yield values["event_timestamp"], position, name, *typed_values


def ingest_catalogue(tables: Tables):
    def get_group_key(pair):
        day = (
            date.fromisoformat(pair.sent["date"])
            if pair.outcome.accepted
            else pair.delivery.publish_time.date()
        )
        return pair.key, pair.outcome.verdict, day

    for key, group in group_by(tables.pairs, get_group_key).items():
        yield *key, len(group), sum(
            pair.outcome.row.count(None) for pair in group if pair.outcome.accepted
        )


def launch_consumers(tables: Tables):
    entries, used_targets = tables.entries(), set()
    for launch_id, schema_key, *flags in sorted(tables.rows("consumer_launches")):
        defaults = (source_of(schema_key), "lake", schema_key, "UTC")
        source, dataset, table, time_zone = (
            default if flag is None else flag for flag, default in zip(flags, defaults)
        )
        target = f"{dataset}.{table}"
        counts = (None, None)
        if schema_key not in entries:
            status = "no_schema"
        elif source is None:
            status = "no_source"
        elif time_zone not in available_timezones():
            status = "bad_zone"
        elif target in used_targets:
            status = "target_taken"
        else:
            used_targets.add(target)
            outcome_counts = Counter(
                outcome.accepted
                for _, outcome in validate_deliveries(
                    tables.subscription(source), entries[schema_key], time_zone
                )
            )
            status = "ran"
            counts = (outcome_counts[True], outcome_counts[False])
        yield launch_id, f"ingest-{schema_key.replace('_', '-')}-to-parquet", source, target, status, *counts


def route_by_envelope(tables: Tables):
    entries = tables.entries()
    route_counts = Counter()
    for delivery in tables.deliveries:
        doc, schema_key = document(delivery.payload), None
        if isinstance(doc, dict):
            name = doc.get("event_name")
            version = doc.get("event_version")
            schema_key = (
                f"{name}_v{int(version)}"
                if isinstance(name, str) and isinstance(version, int)
                else None
            )
        route = (
            (schema_key, validate_document(doc, entries[schema_key]).verdict)
            if schema_key in entries
            else (None, "unrouted")
        )
        route_counts[delivery.subscription, *route] += 1
    return [(*route, count) for route, count in route_counts.items()]


def land_raw_messages(tables: Tables):
    for row in tables.deliveries:
        size = None if row.payload is None else len(row.payload)
        yield row.subscription, row.message_id, row.publish_time, row.publish_time.date(), size, digest(
            row.payload
        )


def backfill_sales(tables: Tables):
    return [
        (file_id, line_no, outcome.verdict, *_row_if_accepted(outcome))
        for file_id, line_no, outcome in tables.lines
    ]


def ingest_archive_strictly(tables: Tables):
    lines_by_file = group_by(tables.lines, lambda line: line.file_id)
    for file in tables.rows("sale_archive"):
        file_lines = lines_by_file.get(file.file_id, [])
        errors = [
            line
            for line in file_lines
            if line.outcome.verdict not in {"accepted", *DISCARD_VERDICTS}
        ]
        loaded_count = sum(line.outcome.accepted for line in file_lines)
        if errors:
            yield file.file_id, True, errors[0].line_no, errors[0].outcome.verdict, 0, 0
        else:
            yield file.file_id, False, None, None, loaded_count, len(
                file_lines
            ) - loaded_count


def reject_log(tables: Tables):
    """Yield the expected reject log. Invalid values are parsed because any equivalent JSON serialization is correct."""
    for schema_key, delivery, doc, (verdict, field, *_) in tables.pairs:
        if verdict == "date_mismatch":
            value = f"{doc['date']} != {convert(doc['event_timestamp'], 'TIMESTAMP').date()}"
        else:
            value = [doc[field]] if field and field in doc else None
        if verdict != "accepted":
            yield schema_key, delivery.message_id, verdict, field, value, digest(
                delivery.payload
            )


def enforce_required_fields(tables: Tables):
    fields_by_schema = dict(tables.rows("schema_catalogue"))
    for schema_key, delivery, doc, _ in tables.accepted_pairs:
        required_fields = [
            field["name"]
            for field in fields_by_schema[schema_key]
            if field["mode"] == "REQUIRED"
        ]
        null_fields = [name for name in required_fields if doc[name] is None]
        if null_fields:
            yield schema_key, delivery.message_id, date.fromisoformat(
                doc["date"]
            ), ",".join(null_fields)


def union_sale_versions(tables: Tables):
    v1_rows = list(tables.rows("stored_sales"))
    for (_, v1_outcome), (_, v2_outcome) in zip(
        validate_deliveries(tables.sales, SALE_FIELDS),
        validate_deliveries(tables.sales, SALE_V2_FIELDS),
    ):
        if v2_outcome.accepted:
            yield "sale_complete_v2", *v2_outcome.row
        elif v1_outcome.accepted:
            v1_rows.append(v1_outcome.row)
    for *row_prefix, day in v1_rows:
        yield "sale_complete_v1", *row_prefix, None, None, day


def upsert_latest_sales(tables: Tables):
    rows = [
        row
        for row in tables.rows("stored_sales")
        + get_accepted_rows(tables.sales, SALE_FIELDS)
        if row[4] is not None
    ]
    for versions in group_by(rows, lambda row: row[4]).values():
        yield max(
            versions, key=lambda row: [(value is not None, value) for value in row]
        )


def deduplicate_sales(tables: Tables):
    return {
        (digest(sale.payload), *outcome.row)
        for sale, outcome in validate_deliveries(tables.sales, SALE_FIELDS)
        if outcome.accepted
    }


def merge_new_registrations(tables: Tables):
    stored_rows = tables.rows("stored_registrations")
    return [
        *stored_rows,
        *(
            set(get_accepted_rows(tables.registrations, REGISTRATION_FIELDS))
            - set(stored_rows)
        ),
    ]


def rebuild_sale_dates(tables: Tables):
    def is_in_rebuild_range(row):
        return date(2024, 1, 29) <= row[-1] <= date(2024, 2, 4)

    rebuilt_rows = {
        line.outcome.row
        for line in tables.lines
        if line.outcome.accepted and is_in_rebuild_range(line.outcome.row)
    }
    return [
        *rebuilt_rows,
        *(row for row in tables.rows("stored_sales") if not is_in_rebuild_range(row)),
    ]


def reconcile_sales(tables: Tables):
    archived_counts = Counter(
        line.outcome.row for line in tables.lines if line.outcome.accepted
    )
    stored_counts = Counter(map(tuple, tables.rows("stored_sales")))
    for day, rows in group_by(
        archived_counts | stored_counts, lambda row: row[-1]
    ).items():
        count_pairs = [(archived_counts[row], stored_counts[row]) for row in rows]
        yield day, *map(
            sum,
            zip(
                *(
                    (a, s, max(a - s, 0), max(s - a, 0), s == 0, a == 0)
                    for a, s in count_pairs
                )
            ),
        )


def redate_registrations(tables: Tables):
    stored_rows = tables.rows("stored_registrations")
    old_partitions = group_by(stored_rows, lambda row: row.date)
    new_partitions = group_by(stored_rows, lambda row: row.event_timestamp.date())
    for day in old_partitions.keys() | new_partitions.keys():
        event_times = [row.event_timestamp for row in new_partitions.get(day, [])]
        old_count = len(old_partitions.get(day, []))
        unchanged_count = sum(row.date == day for row in new_partitions.get(day, []))
        time_range = min(event_times, default=None), max(event_times, default=None)
        yield day, old_count, old_count - unchanged_count, len(
            event_times
        ) - unchanged_count, len(event_times), *time_range


def replay_dead_letters(tables: Tables):
    entries = tables.entries("catalogue_refresh")
    groups = group_by(
        tables.rows("dead_letters"),
        lambda message: (message.subscription, message.payload),
    )
    for (subscription, payload), dead_letters in groups.items():
        message_ids = {message.message_id for message in dead_letters}
        schema_keys = [
            schema_key
            for schema_key in entries
            if source_of(schema_key) == subscription
        ]
        if not schema_keys:
            yield min(message_ids), subscription, None, "no_schema", len(
                message_ids
            ), None, None
        for schema_key in schema_keys:
            outcome = validate_document(document(payload), entries[schema_key])
            row = (
                dict(zip(entries[schema_key], outcome.row)) if outcome.accepted else {}
            )
            yield min(message_ids), subscription, schema_key, outcome.verdict, len(
                message_ids
            ), row.get("event_timestamp"), row.get("date")


def dead_letter_lineage(tables: Tables):
    dead_letters = {
        message.message_id: message for message in tables.rows("dead_letters")
    }
    parents = {
        message.message_id: message.replay_of
        for message in dead_letters.values()
        if message.replay_of in dead_letters
        and dead_letters[message.replay_of].publish_time < message.publish_time
    }
    replayed_ids = set(parents.values())
    for message_id in dead_letters:
        path = [message_id]
        while path[-1] in parents:
            path.append(parents[path[-1]])
        root = dead_letters[path[-1]]
        attempts = sum(dead_letters[node_id].attempts or 0 for node_id in path)
        lineage_flags = root.replay_of is not None, message_id not in replayed_ids
        yield message_id, root.message_id, root.publish_time, len(
            path
        ) - 1, attempts, *lineage_flags


def repair_rejected_sales(tables: Tables):
    for sale, original_outcome in validate_deliveries(set(tables.sales), SALE_FIELDS):
        if original_outcome.accepted or not isinstance(document(sale.payload), dict):
            continue
        doc, repairs = dict(document(sale.payload)), []

        def apply_repair(repair_name, field, value):
            if value is not None:
                doc[field] = value
                repairs.append(repair_name)

        if kind(doc.get("event_timestamp")) in ("integer", "string"):
            apply_repair(
                "timestamp", "event_timestamp", convert(doc["event_timestamp"], "FLOAT")
            )
        if (
            kind(doc.get("event_timestamp")) == "float"
            and 1e12 <= doc["event_timestamp"] < 1e14
        ):
            apply_repair(
                "milliseconds", "event_timestamp", doc["event_timestamp"] / 1000
            )
        if kind(doc.get("event_version")) == "string":
            apply_repair(
                "version", "event_version", convert(doc["event_version"], "INTEGER")
            )
        if kind(doc.get("date")) == "string" and "/" in doc["date"]:
            apply_repair("date", "date", doc["date"].replace("/", "-"))
        if repairs:
            repaired_outcome = validate_document(doc, SALE_FIELDS)
            yield sale.message_id, ",".join(
                repairs
            ), original_outcome.verdict, repaired_outcome.verdict, *_row_if_accepted(
                repaired_outcome
            )


def _iter_leaves(value, depth: int):
    if isinstance(value, list):
        for item in value:
            yield from _iter_leaves(item, depth + 1)
    elif isinstance(value, str) and not isinstance(
        document(value.encode()), ParseFailure
    ):
        yield from _iter_leaves(document(value.encode()), depth + 1)
    else:
        yield validate_document(value, SALE_FIELDS), depth


def unwrap_batched_sales(tables: Tables):
    for sale, batch_outcome in validate_deliveries(set(tables.sales), SALE_FIELDS):
        if batch_outcome.verdict == "not_object":
            for position, (outcome, depth) in enumerate(
                _iter_leaves(document(sale.payload), 0), 1
            ):
                yield sale.message_id, position, depth, outcome.verdict, *_row_if_accepted(
                    outcome
                )
