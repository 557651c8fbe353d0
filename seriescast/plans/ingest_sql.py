"""DuckDB reference queries for the jobs in ``ingest``."""

from seriescast.plans.tables_sql import (
    unpivot_lines_sql,
    explode_fields_sql,
    parse_lines_sql,
    unpivot_wide_sql,
)

_SOURCES = [
    ("cases", "case_lines", "cases_wide"),
    ("deaths", "death_lines", "deaths_wide"),
]

LONG_COUNTS = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, * FROM {unpivot_lines_sql(lines_table)}"
    for measure, lines_table, _ in _SOURCES
)

LONG_WAREHOUSE_COUNTS = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, * FROM {unpivot_wide_sql(wide_table)}"
    for measure, _, wide_table in _SOURCES
)

LINE_STATUSES = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, line_id,
           CASE WHEN trim(l.line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN state IS NULL OR county_fips_code IS NULL THEN 'no_key'
                WHEN line_id > min(line_id) OVER (PARTITION BY l.line) THEN 'repeat'
                WHEN line_id > min(line_id) OVER (PARTITION BY state, county_fips_code)
                    THEN 'conflict'
                ELSE 'ok' END AS status,
           CASE WHEN doc IS NOT NULL THEN coalesce(usable, 0)::INTEGER END AS n_usable,
           CASE WHEN doc IS NOT NULL THEN coalesce(bad, 0)::INTEGER END AS n_bad,
           CASE WHEN doc IS NOT NULL THEN coalesce(stray, 0)::INTEGER END AS n_stray
    FROM {lines_table} l
    LEFT JOIN {parse_lines_sql(lines_table)} USING (line_id)
    LEFT JOIN (
        SELECT line_id,
               count(*) FILTER (date IS NOT NULL AND counts IS NOT NULL) AS usable,
               count(*) FILTER (date IS NOT NULL AND counts IS NULL AND text IS NOT NULL) AS bad,
               count(*) FILTER (
                   date IS NULL AND header NOT IN
                       ('state', 'county_fips_code', 'county_name', 'state_fips_code')
               ) AS stray
        FROM {explode_fields_sql(lines_table)} GROUP BY line_id
    ) USING (line_id)
    """ for measure, lines_table, _ in _SOURCES)

HEADER_CALENDAR = f"""
    SELECT measure, header, date, count(DISTINCT line_id) AS n_lines,
           count(*) OVER (PARTITION BY header) = 2 AS in_both
    FROM (
        SELECT 'cases' AS measure, * FROM {explode_fields_sql("case_lines")}
        UNION ALL SELECT 'deaths', * FROM {explode_fields_sql("death_lines")}
    )
    WHERE starts_with(header, '_')
    GROUP BY measure, header, date
"""

REVISED_COUNTS = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, state, county_fips_code, date, file_count, warehouse_count,
           warehouse_count - file_count AS revision
    FROM (
        SELECT state, county_fips_code, date, max(counts)::BIGINT AS file_count
        FROM {unpivot_lines_sql(lines_table)} GROUP BY ALL
    )
    JOIN (
        SELECT state, county_fips_code, date, max(counts) AS warehouse_count
        FROM {unpivot_wide_sql(wide_table)} GROUP BY ALL
    ) USING (state, county_fips_code, date)
    WHERE file_count IS DISTINCT FROM warehouse_count
    """ for measure, lines_table, wide_table in _SOURCES)

KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(DISTINCT [state]) AS n_states,
           count(DISTINCT [county_fips_code]) AS n_codes,
           count(DISTINCT [state, county_fips_code]) AS n_counties
    FROM {table}
    """ for table in ("cases_wide", "deaths_wide", "county_reports"))

SINGLE_LINE_SETTINGS = """
    SELECT file_id, content, strlen(content) AS n_bytes, base64(encode(content)) AS content_base64
    FROM (
        SELECT file_id, replace(replace(body, chr(13), ''), chr(10), '') AS content
        FROM connector_files WHERE body <> ''
    )
"""
