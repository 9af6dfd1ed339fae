import json

import pytest

from eventsluice import Catalogue, EventSchema, InvalidSchema
from eventsluice.runtime import MAX_SETTINGS_ROWS
from eventsluice.schema import default_subscription
from eventsluice.shipped import REGISTRATION_V1, SALE_COMPLETE_V1
from eventsluice.streaming.consumer import job_name
from tests.awkward_data import make_catalogue_entry
from tests.brute_force.rules import SALE_FIELDS, with_envelope


def fields(field_types):
    return make_catalogue_entry("", field_types)[1]


@pytest.mark.parametrize(
    ("field_list", "problem"),
    [
        (None, "empty_schema"),
        ([], "empty_schema"),
        ([None], "bad_name"),
        ([{"type": "STRING"}], "bad_name"),
        (fields(with_envelope(**{"name\n": "STRING"})), "bad_name"),
        (fields(with_envelope(**{"it's": "RECORD"})), "bad_name"),
        (fields(with_envelope(größe="STRING")), "bad_name"),
        (fields(with_envelope(DATE="RECORD")), "repeated_name"),
        (fields({"weight": "float"}), "unknown_type"),
        (fields(with_envelope(lines=["STRING"])), "unknown_type"),
        (fields({"weight": "FLOAT"}), "bad_envelope"),
        (fields(with_envelope() | {"event_timestamp": "FLOAT"}), "bad_envelope"),
    ],
)
def test_rejects_invalid_entry_without_affecting_valid_entries(field_list, problem):
    catalogue = Catalogue.from_json(
        json.dumps({"odd_v1": field_list, "sale_complete_v1": fields(SALE_FIELDS)})
    )
    assert catalogue.refused == {"odd_v1": problem}
    assert catalogue["sale_complete_v1"].text == SALE_COMPLETE_V1.text
    with pytest.raises(InvalidSchema, match=problem):
        catalogue["odd_v1"]


def test_default_names_are_derived_from_schema_key():
    assert default_subscription("sale_complete_v1") == "sale_complete_subscription"
    assert default_subscription("_v1") == "_subscription"
    assert default_subscription("audit") is None
    assert (
        job_name("sale_complete_v1", "parquet") == "ingest-sale-complete-v1-to-parquet"
    )


def test_schema_diff_ignores_field_modes_but_detects_reordering():
    current = Catalogue.of(
        SALE_COMPLETE_V1, REGISTRATION_V1, EventSchema.with_body("ping_v1")
    )
    refreshed = Catalogue.from_mapping(
        dict(
            [
                make_catalogue_entry(
                    "sale_complete_v1", SALE_FIELDS, required=("column_1",)
                ),
                make_catalogue_entry(
                    "ping_v1", dict(reversed(with_envelope().items()))
                ),
                make_catalogue_entry("pong_v1", with_envelope()),
                make_catalogue_entry("audit", with_envelope()),
            ]
        )
    )
    assert {change.key: change.change for change in current.changes_to(refreshed)} == {
        "ping_v1": "changed",
        "pong_v1": "added",
        "registration_v1": "removed",
        "sale_complete_v1": "same",
    }


def test_oversized_config_table_raises_instead_of_truncating(spark):
    entries_df = spark.range(MAX_SETTINGS_ROWS + 1).selectExpr(
        "string(id) AS schema_key", "NULL AS field_list"
    )
    with pytest.raises(ValueError, match="at most"):
        Catalogue.from_table(entries_df)
