"""Tests for sketch error bounds, sampling bias, and model accuracy on held-out data."""

import math
from collections import Counter
from datetime import timedelta

from eventsluice import Catalogue
from eventsluice.models.causes import label_causes
from eventsluice.models.outliers import score_events
from eventsluice.models.risk import RejectRiskModel, label_messages
from eventsluice.models.volume import forecast_week
from eventsluice.plans import estimates
from eventsluice.plans.estimates import TRAINING_CUTOFF
from eventsluice.reports.contents import ActiveUsers
from eventsluice.reports.rejects import sample_rejects_by_verdict
from eventsluice.reports.traffic import find_hot_keys
from eventsluice.shipped import SALE_COMPLETE_V1, SALE_COMPLETE_V2
from eventsluice.sources.data_folder import DataFolder
from tests.brute_force.rules import (
    ENVELOPE_FIELDS,
    MICROSECOND,
    SALE_FIELDS,
    validate_document,
    convert,
    document,
    exact_text,
    source_of,
)
from tests.brute_force.tables import (
    validate_deliveries,
    group_by,
    truncate_to_hour,
    get_accepted_rows,
)
from tests.support import (
    NOON,
    assert_same_rows,
    make_deliveries_df,
    collect_rows,
    make_sale,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_active_users(spark, data):
    rows_by_day = group_by(
        data.rows("stored_sales") + get_accepted_rows(data.sales, SALE_FIELDS),
        lambda row: row[-1],
    )
    result = collect_rows(estimates.approx_active_users(spark, data.path))
    assert_same_rows(
        [row[:2] for row in result],
        [(day, len(rows)) for day, rows in rows_by_day.items()],
    )
    for day, _, daily_users, weekly_users in result:
        week_rows = [
            row
            for other_day, rows in rows_by_day.items()
            if 0 <= (day - other_day).days < 7
            for row in rows
        ]
        assert is_within_tolerance(
            daily_users, len({row[3] for row in rows_by_day[day]} - {None})
        )
        assert is_within_tolerance(
            weekly_users, len({row[3] for row in week_rows} - {None})
        )


def test_new_rows_merge_into_active_user_sketches(spark, lake):
    active_users = ActiveUsers(lake, "sales")
    for start_id in (0, 100_000):
        active_users.add(
            spark.range(start_id, start_id + 200_000).selectExpr(
                "string(id) AS user_id", "DATE'2024-01-01' AS date"
            )
        )
    ((_, row_count, daily_users, weekly_users),) = collect_rows(
        active_users.estimates()
    )
    assert (
        row_count == 400_000
        and is_within_tolerance(daily_users, 300_000)
        and is_within_tolerance(weekly_users, 300_000)
    )


def test_lag_percentiles(spark, data):
    grouped_pairs = group_by(
        data.accepted_pairs, lambda pair: (pair.key, pair.delivery.producer)
    )
    result = collect_rows(estimates.approx_lag_percentiles(spark, data.path))
    assert_same_rows([row[:2] for row in result], grouped_pairs)
    for key, producer, count, min_lag, *percentiles, max_lag in result:
        timestamps = (
            (
                pair.delivery.publish_time,
                convert(pair.sent["event_timestamp"], "TIMESTAMP"),
            )
            for pair in grouped_pairs[key, producer]
        )
        lags = sorted(
            (publish_time - event_time) // MICROSECOND
            for publish_time, event_time in timestamps
        )
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        assert percentiles == sorted(percentiles)
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                lag
                in lags[
                    max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


def test_hot_keys(spark, data):
    keyed_deliveries = [row for row in data.deliveries if row.ordering_key is not None]
    totals = Counter(row.subscription for row in keyed_deliveries)
    counts = Counter((row.subscription, row.ordering_key) for row in keyed_deliveries)
    result = collect_rows(estimates.approx_hot_keys(spark, data.path))
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in result
    }
    for subscription, key, estimate, total in result:
        assert total == totals[subscription]
        assert (
            abs(estimate - counts[subscription, key])
            <= 0.005 * total
            <= counts[subscription, key]
        )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    deliveries = spark.range(1_000_000).selectExpr(
        "'s' AS subscription", f"{key_expr} AS ordering_key"
    )
    ((_, hot_key, estimate, _),) = collect_rows(find_hot_keys(deliveries))
    assert hot_key == "hot" and abs(estimate - 10_000) <= 500


def test_key_cardinality(spark, data):
    members = [
        (row.subscription, key, exact_text(value))
        for row, doc in data.objects
        for key, value in doc.items()
    ]
    members_by_key = group_by(
        (member for member in members if member[2] is not None),
        lambda member: member[:2],
    )
    result = collect_rows(estimates.approx_key_cardinality(spark, data.path))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(group)) for key, group in members_by_key.items()],
    )
    for subscription, key, count, estimate in result:
        assert 1 <= estimate <= count and is_within_tolerance(
            estimate, len(set(members_by_key[subscription, key]))
        )


def test_reject_sample(spark, data):
    sorted_sales = sorted(
        set(data.sales), key=lambda row: (row.publish_time, row.message_id)
    )
    verdicts = {
        row: outcome.verdict
        for row, outcome in validate_deliveries(sorted_sales, SALE_FIELDS)
        if not outcome.accepted
    }
    rejects_by_verdict = group_by(verdicts, verdicts.get)
    sales_by_id = {row.message_id: row for row in sorted_sales}
    sample = collect_rows(estimates.sample_rejects(spark, data.path))
    in_first_half = []
    assert Counter(row[1] for row in set(sample)) == {
        verdict: min(20, len(rows)) for verdict, rows in rejects_by_verdict.items()
    }
    assert len(set(sample)) == len(sample)
    for message_id, *columns in sample:
        message = sales_by_id[message_id]
        group = rejects_by_verdict[verdicts[message]]
        payload_size = None if message.payload is None else len(message.payload)
        assert columns == [
            verdicts[message],
            message.producer,
            message.publish_time,
            payload_size,
            len(group),
        ]
        if len(group) > 20:
            in_first_half.append(group.index(message) < len(group) / 2)
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 2 * math.sqrt(
        len(in_first_half)
    )


def test_reject_sample_ignores_row_order_and_duplicates(spark, sample_data):
    deliveries = DataFolder(spark, sample_data.path).sales().read()
    shuffled = deliveries.union(deliveries.sample(0.5, seed=1)).repartition(5)
    assert_same_rows(
        sample_rejects_by_verdict(shuffled, SALE_COMPLETE_V1),
        collect_rows(sample_rejects_by_verdict(deliveries, SALE_COMPLETE_V1)),
    )


def test_forecast_error_is_within_tolerance_of_seasonal_mean_baseline(spark, data):
    counts = Counter(
        (row.subscription, truncate_to_hour(row.publish_time))
        for row in data.deliveries
    )
    training_subscriptions = {
        subscription for subscription, hour in counts if hour < TRAINING_CUTOFF
    }
    forecast_keys = [
        (name, TRAINING_CUTOFF + timedelta(hours=offset))
        for name in training_subscriptions
        for offset in range(168)
    ]
    result = collect_rows(estimates.forecast_hourly_volume(spark, data.path))
    assert_same_rows(
        [row[:3] for row in result], [(*key, counts[key]) for key in forecast_keys]
    )
    assert all(0 <= row[3] < math.inf for row in result)
    baseline_error = sum(
        abs(
            counts[name, hour]
            - sum(counts[name, hour - timedelta(weeks=lag)] for lag in (1, 2, 3)) / 3
        )
        for name, hour in forecast_keys
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in result)
        <= 1.05 * baseline_error
    )


def test_forecast_does_not_leak_future_data(spark, sample_data):
    deliveries = DataFolder(spark, sample_data.path).messages().read()
    history = deliveries.filter(deliveries.publish_time < TRAINING_CUTOFF)
    assert_same_rows(
        *(
            collect_rows(forecast_week(df, TRAINING_CUTOFF).drop("actual"))
            for df in (deliveries, history)
        )
    )


def test_reject_risk_error_is_within_tolerance_of_producer_rate_baseline(spark, data):
    labels = {
        row: not outcome.accepted
        for row, outcome in validate_deliveries(set(data.sales), SALE_FIELDS)
    }
    training = [row for row in labels if row.publish_time < TRAINING_CUTOFF]
    held_out = labels.keys() - set(training)
    overall_rate = sum(map(labels.get, training)) / len(training) if training else 0.5
    rows_by_producer = group_by(training, lambda row: row.producer)
    reject_rates = {
        producer: sum(map(labels.get, rows)) / len(rows)
        for producer, rows in rows_by_producer.items()
    }
    result = collect_rows(estimates.learn_reject_risk(spark, data.path))
    assert_same_rows(
        [row[:2] for row in result], [(row.message_id, labels[row]) for row in held_out]
    )
    assert all(0 <= risk <= 1 for *_, risk in result)
    baseline_error = sum(
        (reject_rates.get(row.producer, overall_rate) - labels[row]) ** 2
        for row in held_out
    )
    assert (
        sum((risk - label) ** 2 for _, label, risk in result) <= 1.05 * baseline_error
    )


def test_risk_defaults_to_one_half_without_training_data(spark):
    messages = label_messages(
        make_deliveries_df(spark, [make_sale(), None]), SALE_COMPLETE_V1
    )
    assert collect_rows(
        RejectRiskModel.fit(messages.limit(0)).score(messages).select("risk")
    ) == [(0.5,), (0.5,)]


def test_every_reject_is_in_exactly_one_cluster(spark, data):
    entries = data.entries()

    def count_rejects(messages):
        return sum(
            not any(
                validate_document(document(row.payload), fields).accepted
                for fields in schemas or [ENVELOPE_FIELDS]
            )
            for row in set(messages)
            for schemas in [
                [
                    fields
                    for key, fields in entries.items()
                    if source_of(key) == row.subscription
                ]
            ]
        )

    causes = estimates.cluster_reject_causes(spark, data.path)
    clusters = collect_rows(causes.select("cluster_id", "messages", "dead_letters"))
    dead_letter_count = count_rejects(data.rows("dead_letters"))
    assert len({row[0] for row in clusters}) == len(clusters)
    assert (
        sum(row[1] for row in clusters)
        == count_rejects(data.deliveries) + dead_letter_count
    )
    assert sum(row[2] for row in clusters) == dead_letter_count


def test_injected_bugs_form_one_cluster_each(spark):
    # Synthetic producer bugs, each applied to several different sales.
    bugs = {
        "cut off": lambda n: make_sale()[: 20 + 9 * n],
        "trailing text": lambda n: make_sale() + b" sent %d" % n,
        "byte-order mark": lambda n: b"\xef\xbb\xbf" + make_sale(column_1=str(n)),
        "bare NaN or Infinity": lambda n: make_sale(**{f"rate_{n}": "NaN"}),
        "single-byte encoding": lambda n: make_sale(note=f'"crème {n}"')
        .decode()
        .encode("latin-1"),
        "ends inside a character": lambda n: make_sale(note=f'"{n} €"')[:-3],
        "top-level array": lambda n: b"[" + b",".join([make_sale()] * n) + b"]",
        "key misspelt": lambda n: make_sale(user_id=None, USER_ID=str(n)),
        "key absent": lambda n: make_sale(user_id=None, column_1=str(n)),
        "milliseconds": lambda n: make_sale(event_timestamp=f"170929440000{n}.0"),
        "a day behind": lambda n: make_sale(
            NOON + timedelta(days=n + 1), date=f'"2024-03-0{n + 1}"'
        ),
        'string like "9,9"': lambda n: make_sale(column_1=f'"{7**n},50"'),
    }
    symptom_by_payload = {
        make_payload(n): symptom
        for symptom, make_payload in bugs.items()
        for n in range(5)
    }
    catalogue = Catalogue.of(SALE_COMPLETE_V1, SALE_COMPLETE_V2)
    labelled = label_causes(
        make_deliveries_df(spark, [make_sale(), *symptom_by_payload]), catalogue
    )
    assert_same_rows(labelled.select("payload", "symptom"), symptom_by_payload.items())
    assert labelled.select("cluster_id").distinct().count() == len(bugs)


def test_every_accepted_message_gets_one_score(spark, data):
    scores = collect_rows(estimates.score_unusual_events(spark, data.path))
    messages = {(pair.key, pair.delivery.message_id) for pair in data.accepted_pairs}
    assert_same_rows([row[:2] for row in scores], messages)
    assert all(0 <= row[2] < math.inf for row in scores)


def test_only_injected_outliers_get_positive_scores(spark):
    outliers = {
        "column_1": make_sale(column_1="250000"),
        "user_id": make_sale(user_id='"8 "'),
        "column_2": make_sale(column_2="0"),
        "column_3": make_sale(column_3="null"),
        "event_timestamp": make_sale(NOON + timedelta(hours=5)),
    }
    inliers = [make_sale(column_1=str(2 + i % 40)) for i in range(300)]
    scores = score_events(
        make_deliveries_df(spark, [*outliers.values(), *inliers]),
        Catalogue.of(SALE_COMPLETE_V1),
    )
    assert_same_rows(
        scores.filter("score > 0").select("message_id", "odd_field"),
        enumerate(outliers),
    )
