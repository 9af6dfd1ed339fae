"""Catalogue validation against real traffic, to run before consumers start."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from eventsluice.catalogue import Catalogue, group_by_subscription
from eventsluice.functions.sql import constant
from eventsluice.operators.frames import create_config_df, summarize
from eventsluice.operators.pairs import filter_by_subscriptions, with_validation_results
from eventsluice.schema import default_subscription


def validate_entries(
    catalogues: Mapping[str, Catalogue], deliveries: DataFrame
) -> DataFrame:
    """List every entry of the named catalogues with its ``problem``, if any, and its source's delivery count."""
    entries = [
        {
            "catalogue": name,
            "schema_key": key,
            "problem": catalogue.refused.get(key),
            "source": default_subscription(key),
            "schema_text": catalogue[key].text if key in catalogue else None,
        }
        for name, catalogue in catalogues.items()
        for key in (*catalogue.schemas, *catalogue.refused)
    ]
    columns = ("catalogue", "schema_key", "problem", "source", "schema_text")
    return (
        create_config_df(
            deliveries.sparkSession,
            entries,
            ", ".join(f"{name} string" for name in columns),
        )
        .join(
            summarize(deliveries, "subscription AS source", arrived="count(*)"),
            "source",
            "left",
        )
        .selectExpr(*columns, "coalesce(arrived, 0) AS deliveries")
    )


def compute_change_impact(
    deliveries: DataFrame, current: Catalogue, refreshed: Catalogue
) -> DataFrame:
    """Count each schema key's deliveries by their verdicts before and after a catalogue refresh.

    Each delivery is parsed once, and validated only once against an entry that both catalogues share.
    """
    schemas_by_subscription = {}
    changes_by_subscription = {}
    for subscription, changes in group_by_subscription(
        current.changes_to(refreshed)
    ).items():
        distinct_schemas = {
            schema.text: schema
            for change in changes
            for schema in (change.old, change.new)
            if schema
        }
        schemas_by_subscription[subscription] = list(distinct_schemas.values())
        changes_by_subscription[subscription] = [
            {
                "schema_key": change.key,
                "change": change.change,
                "old": change.old and list(distinct_schemas).index(change.old.text),
                "new": change.new and list(distinct_schemas).index(change.new.text),
            }
            for change in changes
        ]
    changes_sql = constant(
        changes_by_subscription,
        "map<string, array<struct<schema_key: string, change: string, old: int, new: int>>>",
    )
    validated = with_validation_results(
        filter_by_subscriptions(deliveries, schemas_by_subscription),
        schemas_by_subscription,
    )
    return summarize(
        validated.selectExpr("*", f"inline({changes_sql}[subscription])"),
        "schema_key",
        "change",
        *(
            f"coalesce(get(findings, {side}).finding.verdict, 'no_schema') AS {side}_verdict"
            for side in ("old", "new")
        ),
        deliveries="count(*)",
        producers="count(DISTINCT producer)",
    )
