"""Physical plans: column pruning at the scan, one shuffle of the plays for
sessionizing, no Python outside forecasting."""

from __future__ import annotations

from encore.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessionizing_stays_in_the_jvm(spark, odd):
    p = plan(reports.sessionize_plays(spark, odd))
    assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark, odd):
    p = plan(reports.top_songs(spark, odd))
    schemas = [line for line in p.split("\n") if "ReadSchema" in line]
    assert schemas and all("artist_name" not in line for line in schemas)


def test_one_user_filter_reaches_the_scan(spark, odd):
    p = reports.daily_session_counts_one_user(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in p and "u000000000" in p


def test_dense_series_reads_the_log_once_without_artists(spark, odd):
    scans = [line for line in plan(reports.dense_daily_series(spark, odd)).split("\n") if "ReadSchema" in line and "track_name" in line]
    assert len(scans) == 1 and "artist" not in scans[0]


def test_whole_plays_are_dealt_out_before_they_are_grouped(spark, odd):
    for job in (reports.repeated_plays, reports.distinct_plays):
        plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")  # the plan starts with the last step
