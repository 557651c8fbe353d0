"""DuckDB reference queries for the final tables of the ``streams`` jobs that have exact results."""

from seriescast.plans.tables_sql import (
    LATEST_REPORTS,
    daily_increments_sql,
    explode_fields_sql,
    parse_lines_sql,
)

VALID_COUNT_PAIRS = f"""
    WITH pairs AS (
        SELECT state, county_fips_code, c.line_id AS case_line, d.line_id AS death_line
        FROM {parse_lines_sql("case_lines")} c
        JOIN {parse_lines_sql("death_lines")} d USING (state, county_fips_code)
    ),
    cells AS (
        SELECT pairs.*, date, counts AS cases, NULL::INTEGER AS deaths
        FROM pairs JOIN {explode_fields_sql("case_lines")} ON line_id = case_line
        UNION ALL
        SELECT pairs.*, date, NULL, counts
        FROM pairs JOIN {explode_fields_sql("death_lines")} ON line_id = death_line
    )
    SELECT state, county_fips_code, date, max(cases) AS cases, max(deaths) AS deaths
    FROM cells WHERE date IS NOT NULL AND coalesce(cases, deaths) IS NOT NULL
    GROUP BY state, county_fips_code, date, case_line, death_line
"""

LATEST_COUNTS = f"SELECT state, county_fips_code, date, report_id, cases, deaths FROM {LATEST_REPORTS}"

REPORTED_INCREMENTS = f"SELECT * FROM {daily_increments_sql(LATEST_REPORTS)}"

REPORTED_STATE_HISTORY = f"""
    SELECT state, date, count(*) AS n_counties,
           sum(daily_deaths)::BIGINT AS deaths, sum(daily_cases)::BIGINT AS cases
    FROM {daily_increments_sql(LATEST_REPORTS)} GROUP BY ALL
"""
