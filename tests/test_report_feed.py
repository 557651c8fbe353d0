"""Tests that the approximate aggregations stay within their error bounds."""

from seriescast.plans.report_feed import (
    approx_increment_quantiles,
    approx_reporting_counties,
)
from seriescast.plans.streams_sql import REPORTED_INCREMENTS
from tests.helpers import run_sql, to_pandas

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT coalesce(week, 'all') AS period, count(*) AS n_rows,
           count(DISTINCT [state]) AS n_states,
           count(DISTINCT [state, county_fips_code]) AS n_counties
    FROM (SELECT *, date_trunc('week', received_at)::DATE::VARCHAR AS week FROM county_reports)
    GROUP BY ROLLUP (week) ORDER BY period
"""


def test_approx_distinct_counts_are_close_to_exact_counts(spark, any_dir):
    estimates = to_pandas(approx_reporting_counties(spark, any_dir), "period")
    exact = run_sql(any_dir, EXACT_DISTINCT_COUNTS_SQL).to_pandas()
    assert estimates[["period", "n_rows"]].equals(exact[["period", "n_rows"]])
    for column in ("n_states", "n_counties"):
        assert ((estimates[column] - exact[column]).abs() <= 0.02 * exact[column]).all()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    estimates = to_pandas(approx_increment_quantiles(spark, any_dir)).set_index("state")
    cases_by_state = (
        run_sql(any_dir, REPORTED_INCREMENTS)
        .to_pandas()
        .groupby("state")["daily_cases"]
    )
    assert len(estimates) == len(cases_by_state)
    for state, values in cases_by_state:
        row = estimates.loc[state]
        assert list(row[:3]) == [len(values), values.min(), values.max()]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (values == row[column]).any()
            assert (values < row[column]).mean() <= quantile + 0.002
            assert (values <= row[column]).mean() >= quantile - 0.002
