"""Compare each query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tests.tables import assert_rows
from topicflow.jobs import addresses as address_jobs
from topicflow.jobs import duckdb_sql as job_sql
from topicflow.jobs import events, live_tables
from topicflow.reports import (
    addresses,
    audience,
    behaviour,
    capacity,
    delivery,
    enrichment,
    lineage,
    rules,
)
from topicflow.reports import duckdb_sql as report_sql

REFERENCE_SQL = {
    enrichment.event_regions: report_sql.EVENT_REGIONS,
    enrichment.event_calendar_parts: report_sql.EVENT_CALENDAR_PARTS,
    audience.shared_serials: report_sql.SHARED_SERIALS,
    audience.daily_activity: report_sql.DAILY_ACTIVITY,
    audience.retention: report_sql.RETENTION,
    behaviour.page_trails: report_sql.PAGE_TRAILS,
    behaviour.sessions: report_sql.SESSIONS,
    behaviour.purchase_funnel: report_sql.PURCHASE_FUNNEL,
    behaviour.slot_click_rates: report_sql.SLOT_CLICK_RATES,
    behaviour.top_items: report_sql.TOP_ITEMS,
    addresses.unknown_blocks: report_sql.UNKNOWN_BLOCKS,
    addresses.compact_ranges: report_sql.COMPACT_RANGES,
    addresses.release_differences: report_sql.RELEASE_DIFFERENCES,
    delivery.offset_gaps: report_sql.OFFSET_GAPS,
    delivery.collector_line_losses: report_sql.COLLECTOR_LINE_LOSSES,
    delivery.client_clock_skews: report_sql.CLIENT_CLOCK_SKEWS,
    delivery.volume_alerts: report_sql.VOLUME_ALERTS,
    delivery.chain_losses: report_sql.CHAIN_LOSSES,
    capacity.batch_sizes: report_sql.BATCH_SIZES,
    capacity.partition_balance: report_sql.PARTITION_BALANCE,
    lineage.downstream_topics: report_sql.DOWNSTREAM_TOPICS,
    rules.resolved_mappings: report_sql.RESOLVED_MAPPINGS,
    rules.filters_in_force: report_sql.FILTERS_IN_FORCE,
    rules.call_projections: report_sql.CALL_PROJECTIONS,
    rules.read_projections: report_sql.READ_PROJECTIONS,
    rules.topic_routes: report_sql.TOPIC_ROUTES,
    rules.rule_faults: report_sql.RULE_FAULTS,
    address_jobs.load_address_file: job_sql.CHECKED_ADDRESS_LINES,
    address_jobs.reenrich_events: job_sql.MOVED_EVENTS,
    events.remove_retries: job_sql.FIRST_UPLOADS,
    events.maintain_devices: job_sql.DEVICE_STATES,
    live_tables.drop_resends: job_sql.DEDUPLICATED_RECORDS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    result_df = query(spark, tables.folder)
    assert result_df.columns == tables.columns_of(REFERENCE_SQL[query])
    assert_rows(result_df, tables.sql(REFERENCE_SQL[query]))
