"""Compare plans that can be expressed in SQL with the equivalent query run in DuckDB."""

import duckdb
import pytest

from eventsluice.plans import ingestion, monitoring, recovery, reporting, sql, upkeep
from tests.awkward_data import TABLE_SCHEMAS
from tests.support import assert_same_rows

PLANS = {
    "landed_payloads": ingestion.land_raw_messages,
    "redated_partitions": upkeep.redate_registrations,
    "dead_letter_lineage": recovery.dead_letter_lineage,
    "producer_freshness": monitoring.producer_freshness,
    "producer_spans": monitoring.producer_spans,
    "catalogue_problems": reporting.validate_catalogues,
    "duplicate_counts": reporting.duplicate_report,
}


@pytest.mark.parametrize("statement", PLANS)
def test_plan_matches_duckdb_result(spark, awkward_data, statement):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{awkward_data.path}/{name}.parquet").create_view(name)
        expected = conn.sql(sql.read(statement))
        result = PLANS[statement](spark, awkward_data.path)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
