"""Expected rows of the monitoring and reporting plans."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

from tests.brute_force.rules import (
    ENVELOPE_FIELDS,
    EPOCH,
    MICROSECOND,
    VERDICT_ORDER,
    REFUND_FIELDS,
    REGISTRATION_FIELDS,
    SALE_FIELDS,
    validate_document,
    convert,
    document,
    find_entry_error,
    exact_text,
    kind,
    source_of,
)
from tests.brute_force.tables import (
    Tables,
    validate_deliveries,
    group_by,
    truncate_to_hour,
    get_accepted_rows,
)

HOUR = timedelta(hours=1)


def _rejects(pairs) -> list:
    return [pair for pair in pairs if not pair.outcome.accepted]


def _top_verdict(pairs) -> str | None:
    counts = Counter(pair.outcome.verdict for pair in _rejects(pairs))
    return min(
        counts,
        key=lambda verdict: (-counts[verdict], VERDICT_ORDER.index(verdict)),
        default=None,
    )


def _count_producers(deliveries) -> int:
    return len({delivery.producer for delivery in deliveries} - {None})


def _key_and_day(pair) -> tuple:
    return pair.key, pair.delivery.publish_time.date()


def _sessionize(timestamps, max_gap: timedelta) -> list[list]:
    sessions = []
    for ts in sorted(timestamps):
        if not sessions or ts - sessions[-1][-1] > max_gap:
            sessions.append([])
        sessions[-1].append(ts)
    return sessions


def hourly_sale_totals(data: Tables):
    for hour, rows in group_by(
        get_accepted_rows(data.sales, SALE_FIELDS), lambda row: truncate_to_hour(row[0])
    ).items():
        amounts = [row[5] for row in rows if row[5] is not None]
        flagged = sum(row[7] is True for row in rows)
        yield hour, len(rows), flagged, sum(amounts) if amounts else None, max(
            amounts, default=None
        )


def reject_alerts(data: Tables):
    streams = {
        "sale_complete_v1": validate_deliveries(data.sales, SALE_FIELDS),
        "registration_v1": validate_deliveries(data.registrations, REGISTRATION_FIELDS),
    }
    for key, outcomes in streams.items():
        windowed = [
            (truncate_to_hour(row.publish_time) - offset * HOUR, outcome)
            for row, outcome in outcomes
            for offset in range(3)
        ]
        for start, group in group_by(windowed, lambda item: item[0]).items():
            rejected = sum(not outcome.accepted for _, outcome in group)
            if len(group) >= 5 and Fraction(rejected, len(group)) > Fraction(3, 10):
                unparseable = sum(
                    outcome.verdict in VERDICT_ORDER[:3] for _, outcome in group
                )
                yield key, start, start + 3 * HOUR, len(
                    group
                ), rejected, rejected / len(group), unparseable


def out_of_order_sales(data: Tables):
    watermarks = {}
    for sale, outcome in validate_deliveries(
        sorted(set(data.sales), key=lambda row: (row.publish_time, row.message_id)),
        SALE_FIELDS,
    ):
        if outcome.accepted and sale.ordering_key is not None:
            event_time = outcome.row[0]
            watermark = watermarks.get(sale.ordering_key)
            if watermark and event_time < watermark:
                yield sale.message_id, sale.ordering_key, event_time, watermark, (
                    watermark - event_time
                ) // MICROSECOND
            elif event_time <= sale.publish_time:
                watermarks[sale.ordering_key] = event_time


def producer_freshness(data: Tables):
    for subscription, deliveries in group_by(
        data.deliveries, lambda row: row.subscription
    ).items():
        max_publish_time = max(row.publish_time for row in deliveries)
        for producer, group in group_by(deliveries, lambda row: row.producer).items():
            last_time, last_id = max(
                (row.publish_time, row.message_id) for row in group
            )
            lag = max_publish_time - last_time
            yield subscription, producer, len(
                group
            ), last_time, last_id, lag // MICROSECOND, lag > 24 * HOUR


def producer_spans(data: Tables):
    for producer, group in group_by(data.deliveries, lambda row: row.producer).items():
        spans = (
            _sessionize((row.publish_time for row in group), HOUR)
            if producer is not None
            else []
        )
        for previous, span in zip([None, *spans], spans):
            yield producer, span[0], span[-1], len(span), previous and (
                span[0] - previous[-1]
            ) // MICROSECOND


def registration_sales(data: Tables):
    accepted_sales = [
        (sale, outcome.row)
        for sale, outcome in validate_deliveries(set(data.sales), SALE_FIELDS)
        if outcome.accepted
    ]
    sales_by_key = group_by(accepted_sales, lambda item: item[0].ordering_key)
    sales_by_key.pop(None, None)
    for message, outcome in validate_deliveries(
        set(data.registrations), REGISTRATION_FIELDS
    ):
        if outcome.accepted:
            join_key, registered_at = message.ordering_key, outcome.row[0]
            matches = [
                (
                    message.message_id,
                    sale.message_id,
                    join_key,
                    registered_at,
                    row[0],
                    row[4],
                    row[5],
                )
                for sale, row in sales_by_key.get(join_key, [])
                if timedelta(0) <= row[0] - registered_at < 24 * HOUR
            ]
            yield from matches or [
                (message.message_id, None, join_key, registered_at, None, None, None)
            ]


def validate_catalogues(data: Tables):
    delivery_counts = Counter(row.subscription for row in data.deliveries)
    for name in ("schema_catalogue", "catalogue_refresh"):
        for key, fields in data.rows(name):
            schema_text = (
                None
                if find_entry_error(fields)
                else ",".join(field["name"] + ":" + field["type"] for field in fields)
            )
            yield name, key, find_entry_error(fields), source_of(
                key
            ), schema_text, delivery_counts[source_of(key)]


def schema_change_impact(data: Tables):
    old = data.entries()
    new = data.entries("catalogue_refresh")
    for key in old.keys() | new.keys():
        if key in old and key in new:
            change = (
                "same"
                if list(old[key].items()) == list(new[key].items())
                else "changed"
            )
        else:
            change = "added" if key in new else "removed"

        def get_verdicts(row):
            doc = document(row.payload)
            return tuple(
                (
                    validate_document(doc, entries[key]).verdict
                    if key in entries
                    else "no_schema"
                )
                for entries in (old, new)
            )

        for verdicts, group in group_by(
            data.subscription(source_of(key)), get_verdicts
        ).items():
            yield key, change, *verdicts, len(group), _count_producers(group)


def verdict_counts_daily(data: Tables):
    for group_key, group in group_by(data.pairs, _key_and_day).items():
        counts = Counter(pair.outcome.verdict for pair in group)
        for verdict, count in counts.items():
            index = VERDICT_ORDER.index(verdict)
            yield *group_key, verdict, index + 1, count, sum(
                counts[later] for later in VERDICT_ORDER[index:]
            ), count / len(group)


def producer_scorecard(data: Tables):
    for key, pairs in group_by(data.distinct_pairs, lambda pair: pair.key).items():
        by_producer = group_by(pairs, lambda pair: pair.delivery.producer)
        rejected = {
            producer: _rejects(group) for producer, group in by_producer.items()
        }
        for producer, group in by_producer.items():
            count = len(rejected[producer])
            last_rejected_at = max(
                (pair.delivery.publish_time for pair in rejected[producer]),
                default=None,
            )
            rank = 1 + sum(len(other) > count for other in rejected.values())
            yield key, producer, len(group), count, count / len(group), _top_verdict(
                group
            ), last_rejected_at, rank


def top_offending_values(data: Tables):
    verdicts_without_value = (*VERDICT_ORDER[:4], "date_mismatch", "accepted")
    value_rejects = [
        pair
        for pair in data.distinct_pairs
        if pair.outcome.verdict not in verdicts_without_value
    ]
    for (key, field), pairs in group_by(
        value_rejects, lambda pair: (pair.key, pair.outcome.field)
    ).items():
        by_value = group_by(
            pairs, lambda pair: (kind(pair.sent[field]), exact_text(pair.sent[field]))
        )
        for rank, value in enumerate(
            sorted(by_value, key=lambda value: (-len(by_value[value]), value))[:5], 1
        ):
            yield key, field, rank, *value, len(by_value[value]), min(
                pair.delivery.message_id for pair in by_value[value]
            )


def reject_incidents(data: Tables):
    for key, pairs in group_by(data.distinct_pairs, lambda pair: pair.key).items():
        baseline_rate = Fraction(len(_rejects(pairs)), len(pairs))
        by_hour = group_by(
            pairs, lambda pair: truncate_to_hour(pair.delivery.publish_time)
        )
        spike_hours = [
            hour
            for hour, group in by_hour.items()
            if len(_rejects(group)) >= max(3, 2 * baseline_rate * len(group))
        ]
        for incident in _sessionize(spike_hours, HOUR):
            group = [pair for hour in incident for pair in by_hour[hour]]
            yield key, incident[0], incident[-1] + HOUR, len(group), len(
                _rejects(group)
            ), _top_verdict(group)


def producer_zone_diagnosis(data: Tables):
    events = []
    for delivery, doc in data.objects:
        event_time, day = convert(doc.get("event_timestamp"), "TIMESTAMP"), convert(
            doc.get("date"), "DATE"
        )
        if kind(doc.get("event_timestamp")) == "float" and event_time and day:
            events.append(
                (
                    delivery.producer,
                    (event_time - EPOCH) // timedelta(minutes=1),
                    (day - EPOCH.date()).days,
                )
            )
    for producer, group in group_by(events, lambda item: item[0]).items():
        match_counts = {
            offset: sum((minute + offset) // 1440 == day for _, minute, day in group)
            for offset in range(-720, 841, 15)
        }
        best_offset = min(
            match_counts,
            key=lambda offset: (-match_counts[offset], abs(offset), offset),
        )
        yield producer, len(group), match_counts[0], best_offset, match_counts[
            best_offset
        ]


def partition_lateness(data: Tables):
    for (key, day), pairs in group_by(
        data.accepted_pairs, lambda p: (p.key, date.fromisoformat(p.sent["date"]))
    ).items():
        times = sorted(pair.delivery.publish_time for pair in pairs)
        delays = Counter(max(-1, min(2, (ts.date() - day).days)) for ts in times)
        p99_time = next(
            ts
            for count, ts in enumerate(times, 1)
            if count >= Fraction(99, 100) * len(times)
        )
        yield key, day, len(times), delays[-1], delays[0], delays[1], delays[
            2
        ], p99_time, times[-1]


def subscription_coverage(data: Tables):
    entries = data.entries()
    for name in {row.subscription for row in data.deliveries} | set(
        map(source_of, entries)
    ) - {None}:
        schemas = [fields for key, fields in entries.items() if source_of(key) == name]
        payloads = [row.payload or b"" for row in data.subscription(name)]
        match_counts = Counter(
            min(
                2,
                sum(
                    validate_document(document(payload), fields).accepted
                    for fields in schemas
                ),
            )
            for payload in payloads
        )
        yield name, len(schemas), len(payloads), sum(map(len, payloads)), match_counts[
            0
        ], match_counts[1], match_counts[2]


def match_strays_to_schemas(data: Tables):
    entries = data.entries()
    for delivery, doc in data.objects:
        matching_keys = [
            key
            for key, fields in entries.items()
            if validate_document(doc, fields).accepted
        ]
        candidates = sorted(
            (-len(entries[key]), key)
            for key in matching_keys
            if len(entries[key]) > len(ENVELOPE_FIELDS)
        )
        if candidates and delivery.subscription not in map(source_of, matching_keys):
            yield delivery.subscription, delivery.message_id, doc[
                "event_name"
            ], candidates[0][1], len(candidates)


def name_version_audit(data: Tables):
    for (key, day), pairs in group_by(data.accepted_pairs, _key_and_day).items():
        by_name_version = group_by(
            pairs,
            lambda pair: (pair.sent["event_name"], int(pair.sent["event_version"])),
        )
        for (name, version), group in by_name_version.items():
            producer_count = _count_producers(pair.delivery for pair in group)
            yield key, day, name, version, len(group), len(group) / len(
                pairs
            ), producer_count, f"{name}_v{version}" == key


def duplicate_report(data: Tables):
    delivery_counts = Counter(data.deliveries)
    seen = set()
    resends = set()
    for message in sorted(
        delivery_counts, key=lambda row: (row.publish_time, row.message_id)
    ):
        if message.payload and (message.subscription, message.payload) in seen:
            resends.add(message)
        seen.add((message.subscription, message.payload))
    for group_key, messages in group_by(
        delivery_counts, lambda row: (row.subscription, row.publish_time.date())
    ).items():
        counts = [delivery_counts[message] for message in messages]
        resend_count = len(resends.intersection(messages))
        yield *group_key, sum(counts), len(counts), sum(counts) - len(
            counts
        ), resend_count, max(counts)


def undeclared_keys(data: Tables):
    entries = data.entries()
    for key, pairs in group_by(data.accepted_pairs, lambda pair: pair.key).items():
        members = (
            (name, pair.delivery, value)
            for pair in pairs
            for name, value in pair.sent.items()
        )
        undeclared = [member for member in members if member[0] not in entries[key]]
        for name, group in group_by(undeclared, lambda item: item[0]).items():
            _, deliveries, values = zip(*group)
            times = [row.publish_time for row in deliveries]
            non_null_count = sum(value is not None for value in values)
            yield key, name, len(group), non_null_count, len(group) / len(
                pairs
            ), _count_producers(deliveries), min(times), max(times)


def field_kind_drift(data: Tables):
    entries, histories = data.entries(), {}
    groups = group_by(
        (pair for pair in data.pairs if isinstance(pair.sent, dict)), _key_and_day
    )
    for key, day in sorted(groups):
        for field in entries[key]:
            current = Counter(
                kind(pair.sent[field]) if field in pair.sent else "absent"
                for pair in groups[key, day]
            )
            history, drift = histories.setdefault((key, field), Counter()), (None, None)
            if history:
                diffs = (
                    abs(
                        Fraction(current[k], current.total())
                        - Fraction(history[k], history.total())
                    )
                    for k in current | history
                )
                drift = float(sum(diffs) / 2), len(current.keys() - history.keys())
            yield key, field, day, current.total(), min(
                current, key=lambda name: (-current[name], name)
            ), *drift
            history.update(current)


def infer_catalogue_entries(data: Tables):
    for subscription, objects in group_by(
        data.objects, lambda item: item[0].subscription
    ).items():
        fields = group_by(
            (member for _, doc in objects for member in doc.items()),
            lambda member: member[0],
        )
        for field, members in fields.items():
            if 2 * len(members) >= len(objects):
                values = [value for _, value in members if value is not None]
                type_precedence = (
                    "BOOLEAN",
                    "INTEGER",
                    "FLOAT",
                    "DATE",
                    "TIMESTAMP",
                    "STRING",
                )
                match_counts = {
                    name: sum(convert(value, name) is not None for value in values)
                    for name in type_precedence
                }
                candidates = (
                    name
                    for name in match_counts
                    if values and 20 * match_counts[name] >= 19 * len(values)
                )
                inferred_type = ENVELOPE_FIELDS.get(field) or next(candidates, None)
                yield subscription, field, len(objects), len(members), len(
                    values
                ), inferred_type, match_counts.get(inferred_type)


def _walk_json(value, path: str = "", depth: int = 1):
    if isinstance(value, dict):
        children = [
            ("/" + key.replace("~", "~0").replace("/", "~1"), child)
            for key, child in value.items()
        ]
    else:
        children = (
            [("/~*", child) for child in value] if isinstance(value, list) else []
        )
    for segment, child in children:
        yield path + segment, kind(child), depth
        yield from _walk_json(child, path + segment, depth + 1)


def nested_path_census(data: Tables):
    occurrences = Counter()
    delivery_counts = Counter()
    for delivery, doc in data.objects:
        nodes = [(delivery.subscription, *node) for node in _walk_json(doc)]
        occurrences.update(nodes)
        delivery_counts.update(set(nodes))
    return [
        (*node, count, delivery_counts[node]) for node, count in occurrences.items()
    ]


def field_profile(data: Tables):
    measures = {
        "STRING": lambda text: float(len(text)),
        "DATE": lambda day: float((day - EPOCH.date()).days),
        "TIMESTAMP": lambda ts: (ts - EPOCH).total_seconds(),
    }
    for key, pairs in group_by(data.accepted_pairs, lambda pair: pair.key).items():
        for (field, type_name), column in zip(
            data.entries()[key].items(), zip(*(pair.outcome.row for pair in pairs))
        ):
            numeric_values = [
                measures.get(type_name, float)(value) for value in set(column) - {None}
            ]
            min_max = min(numeric_values, default=None), max(
                numeric_values, default=None
            )
            yield key, field, type_name, len(column), column.count(None), len(
                numeric_values
            ), *min_max


def refunds_without_sale(data: Tables):
    loaded_ids = {
        row[4]
        for row in data.rows("stored_sales")
        + get_accepted_rows(data.sales, SALE_FIELDS)
    }
    verdicts_by_transaction = {}
    for sale, outcome in validate_deliveries(set(data.sales), SALE_FIELDS):
        doc = document(sale.payload)
        if isinstance(doc, dict) and isinstance(doc.get("transaction_id"), str):
            verdicts_by_transaction.setdefault(doc["transaction_id"], []).append(
                outcome.verdict
            )
    refunds = {
        row
        for row in data.rows("other_messages")
        if row.subscription == "refund_issued_subscription"
    }
    for refund, outcome in validate_deliveries(refunds, REFUND_FIELDS):
        if (
            outcome.accepted
            and outcome.row[4] is not None
            and outcome.row[4] not in loaded_ids
        ):
            verdicts = verdicts_by_transaction.get(outcome.row[4], [])
            yield refund.message_id, *outcome.row[4:6], len(verdicts), max(
                verdicts, key=VERDICT_ORDER.index, default=None
            )
