"""DuckDB reference queries for the exact (non-approximate) jobs in ``report_feed``."""

from seriescast.plans.tables_sql import LATEST_REPORTS, daily_increments_sql

COUNT_AUDIT = " UNION ALL ".join(f"""
    SELECT state, county_fips_code, '{measure}' AS measure, count(*) AS n_dates,
           max(date) - min(date) + 1 - count(*) AS n_skipped,
           count(*) - count({measure}) AS n_null,
           count(*) FILTER (daily_{measure} < 0) AS n_falls,
           greatest(0, max(-daily_{measure})) AS largest_fall,
           (last({measure} ORDER BY date) FILTER ({measure} IS NOT NULL)
               - first({measure} ORDER BY date) FILTER ({measure} IS NOT NULL)
               - sum(daily_{measure}))::BIGINT AS lost
    FROM {daily_increments_sql(LATEST_REPORTS)} GROUP BY state, county_fips_code
    """ for measure in ("cases", "deaths"))

REPORT_DELAYS = """
    SELECT DISTINCT report_id, (date - DATE '1970-01-01')::DOUBLE AS date_days,
           epoch_us(received_at) / 1e6 / 86400 AS received_days,
           received_days - date_days AS delay_days
    FROM county_reports
"""
