"""DuckDB reference queries for the jobs in ``county_panel``."""

from seriescast.plans.tables_sql import (
    LATEST_REPORTS,
    daily_increments_sql,
    unpivot_lines_sql,
    join_counts_sql,
    unpivot_wide_sql,
)

_JOINED_COUNTS = join_counts_sql(
    unpivot_wide_sql("cases_wide"), unpivot_wide_sql("deaths_wide")
)

PANEL_FROM_FILES = f"SELECT * FROM {join_counts_sql(unpivot_lines_sql('case_lines'), unpivot_lines_sql('death_lines'))}"

PANEL_FROM_WAREHOUSE = f"SELECT * FROM {_JOINED_COUNTS}"

DAILY_PANEL = f"SELECT * FROM {daily_increments_sql(_JOINED_COUNTS)}"

STATE_HISTORY = f"""
    SELECT state, date, sum(daily_deaths)::BIGINT AS deaths, sum(daily_cases)::BIGINT AS cases
    FROM {daily_increments_sql(_JOINED_COUNTS)} GROUP BY ALL
"""

JOIN_KEY_ISSUES = """
    WITH counties AS (
        SELECT state, county_fips_code,
               state IS NULL OR county_fips_code IS NULL AS null_key,
               count(*) FILTER (is_cases) AS n_case_rows,
               count(*) FILTER (NOT is_cases) AS n_death_rows,
               count(DISTINCT [county_name, state_fips_code]) AS n_labels
        FROM (
            SELECT true AS is_cases, state, county_fips_code, county_name, state_fips_code
            FROM cases_wide
            UNION ALL
            SELECT false, state, county_fips_code, county_name, state_fips_code FROM deaths_wide
        )
        GROUP BY ALL
    )
    SELECT state, county_fips_code,
           CASE WHEN null_key THEN 'null_key'
                WHEN n_death_rows = 0 THEN 'cases_only'
                WHEN n_case_rows = 0 THEN 'deaths_only'
                WHEN n_case_rows > 1 OR n_death_rows > 1 THEN 'repeated'
                WHEN n_labels > 1 THEN 'labels_differ' END AS problem,
           n_case_rows, n_death_rows,
           CASE WHEN null_key THEN 0 ELSE n_case_rows * n_death_rows END AS n_pairs
    FROM counties WHERE problem IS NOT NULL
"""

STATE_CHECK_TOTALS = f"""
    SELECT state, count(*) AS n_rows, count(DISTINCT county_fips_code) AS n_counties,
           min(date) AS first_date, max(date) AS last_date,
           sum(cases)::BIGINT AS sum_cases, sum(deaths)::BIGINT AS sum_deaths
    FROM {_JOINED_COUNTS} GROUP BY ALL
"""

PANEL_WITH_REPORTS = f"""
    SELECT state, county_fips_code, date, cases, deaths, report_id FROM {LATEST_REPORTS}
    UNION ALL
    SELECT state, county_fips_code, date, max(cases), max(deaths), NULL
    FROM {_JOINED_COUNTS} ANTI JOIN {LATEST_REPORTS} USING (state, county_fips_code, date)
    GROUP BY state, county_fips_code, date
"""
