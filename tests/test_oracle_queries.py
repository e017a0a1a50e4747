"""Every query with reference SQL matches it on the sample tables and the dirty copy."""

import os

import pytest

from oracle import assert_same, duck

from connlens.plans import accounts, behaviour, building_blocks, exposure, graphs, quality, reports, shipping
from connlens.sources import ingest

CASES = [
    (reports, n) for n in (
        "top_incoming_sources", "top_outgoing_destinations", "top_incoming_ports",
        "top_outgoing_ports", "latest_incoming", "latest_outgoing", "latest_others",
        "count_incoming_by_source", "count_outgoing_by_destination", "count_incoming_by_port",
        "count_outgoing_by_port", "traffic_report", "period_traffic_report", "tcp_timeline",
        "latest_tcp_sql", "incoming_detail")
] + [
    (ingest, n) for n in ("conn_ingest", "conn_rejects", "load_whole_logs", "rejects_by_file", "conn_core_view")
] + [
    (quality, n) for n in (
        "host_name_map", "hostname_conflicts", "conn_time_labels", "direction_counts",
        "duplicate_uids", "late_rows", "protocol_variants", "column_null_profile",
        "sensor_coverage_daily", "ipv6_share_daily", "tunnel_connections", "log_file_headers",
        "file_arrival_gaps", "arrival_delay_by_sensor", "conn_enriched", "unresolved_top_sources",
        "quarantine_rate_by_sensor")
] + [
    (behaviour, n) for n in (
        "hourly_direction_counts", "conn_state_by_direction", "port_service_mix",
        "bytes_by_remote_host", "top_pairs_by_bytes", "host_pair_counts",
        "duration_stats_by_service", "failed_inbound_sources", "port_scan_sources",
        "new_sources_by_day", "long_connections", "beaconing_pairs", "sessionized_sources",
        "sliding_source_rates", "traffic_anomaly_hours", "inbound_outbound_ratio",
        "top_sources_per_sensor", "latest_incoming_per_sensor", "daily_top_panels",
        "host_first_seen", "service_port_mismatch")
] + [
    (graphs, n) for n in ("host_components", "reachable_from_local")
] + [
    (exposure, "server_peak_load"), (exposure, "access_after_failures"), (accounts, "traffic_accounts"),
    (exposure, "service_outages"), (accounts, "bandwidth_timeline"),
    (shipping, "shipping_audit")
] + [
    (building_blocks, n) for n in (
        "log_scan", "log_skip_comments", "log_split_fields", "trim_fields", "conn_typed",
        "conn_core", "conn_sql_view", "log_rejects", "epoch_to_timestamp",
        "filter_protocol", "filter_incoming", "filter_outgoing", "filter_others",
        "project_endpoints", "enrich_hostname", "number_rows", "sort_newest_first",
        "sort_oldest_first", "sort_by_count", "latest_n", "top_k", "format_time_label",
        "format_time_iso", "stamp_report_time", "report_sink")
]


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    out = {"sample": (sf_dir, duck(sf_dir))}
    if os.path.isdir(odd_dir):
        out["odd"] = (odd_dir, duck(odd_dir))
    return out


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, cons, module, name, which):
    if which not in cons:
        pytest.skip("no dirty copy of the tables")
    data_dir, con = cons[which]
    df = getattr(module, f"{name}_job")(spark, data_dir)
    assert_same(df, con, getattr(module, f"{name.upper()}_SQL"))
