"""Physical plans: pushdown, pruning, no Python in the hot path, no global sorts."""

import pytest

from connlens.plans import behaviour, quality, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.latest_incoming_job, reports.latest_outgoing_job, reports.latest_others_job,
    reports.top_incoming_sources_job, reports.top_outgoing_destinations_job,
    reports.top_incoming_ports_job, reports.top_outgoing_ports_job,
])
def test_report_plans(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "rangepartitioning" not in text.lower()
    assert "EqualTo(proto,tcp)" in text


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(reports.top_incoming_ports_job(spark, sf_dir))
    assert "ReadSchema: struct<resp_h:string,resp_p:int,proto:string>" in text


@pytest.mark.parametrize("job", [
    behaviour.port_scan_sources_job, behaviour.sessionized_sources_job,
    behaviour.beaconing_pairs_job, quality.duplicate_uids_job, quality.column_null_profile_job,
])
def test_no_python_udfs(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "EvalPython" not in text
