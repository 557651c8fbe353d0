"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The ``*_sql`` modules next to the jobs are executable specifications, written for clarity, not scale.
"""


def unpivot_wide_sql(table: str) -> str:
    """Return SQL that unpivots a wide table to one row per input row and date column."""
    return f"""(
        SELECT state, county_fips_code, county_name, state_fips_code,
               strptime(header, '_%Y_%m_%d')::DATE AS date, counts
        FROM {table}
        UNPIVOT INCLUDE NULLS (counts FOR header IN (COLUMNS('^_[0-9_]{{10}}$')))
    )"""


def parse_lines_sql(table: str) -> str:
    """Return SQL that selects the lines that are a single JSON object, with their ID fields."""
    # Parsing would reformat numbers in scientific notation, so quote them first.
    quoted_line = (
        r"""regexp_replace(line, '(\d"\s*:\s*)(-?[\d.]+[eE][+-]?\d+)', '\1"\2"', 'g')"""
    )
    return f"""(
        SELECT line_id, line, doc, doc ->> 'state' AS state,
               doc ->> 'county_fips_code' AS county_fips_code,
               doc ->> 'county_name' AS county_name, doc ->> 'state_fips_code' AS state_fips_code
        FROM (SELECT *, TRY_CAST({quoted_line} AS JSON) AS doc FROM {table})
        WHERE json_type(doc) = 'OBJECT'
    )"""


def explode_fields_sql(table: str) -> str:
    """Return SQL for one row per JSON object and field, with its date and count parsed where valid."""
    return f"""(
        SELECT line_id, key AS header, value AS text,
               CASE WHEN regexp_full_match(key, '_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}')
                    THEN try_strptime(key, '_%Y_%m_%d')::DATE END AS date,
               CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+([.][0-9]+)? *')
                    THEN TRY_CAST(trim(split_part(value, '.', 1)) AS INTEGER) END AS counts
        FROM (
            SELECT line_id,
                   unnest(map_entries(doc::MAP(VARCHAR, VARCHAR)), recursive := true)
            FROM {parse_lines_sql(table)}
        )
    )"""


def unpivot_lines_sql(table: str) -> str:
    """Return SQL for one row per JSON object and date found anywhere in the table."""
    return f"""(
        WITH fields AS MATERIALIZED {explode_fields_sql(table)},
        slots AS (
            SELECT * EXCLUDE (line, doc),
                   unnest((SELECT list(DISTINCT date) FROM fields WHERE date IS NOT NULL)) AS date
            FROM {parse_lines_sql(table)}
        )
        SELECT state, county_fips_code, county_name, state_fips_code, date, counts
        FROM slots LEFT JOIN fields USING (line_id, date)
    )"""


def join_counts_sql(cases: str, deaths: str) -> str:
    """Return SQL that inner joins cases and deaths on county and date, without deduplicating."""
    return f"""(
        SELECT state, county_fips_code, date, c.county_name, c.state_fips_code,
               c.counts AS cases, d.counts AS deaths
        FROM {cases} c JOIN {deaths} d USING (state, county_fips_code, date)
    )"""


def daily_increments_sql(totals: str) -> str:
    """Return SQL that adds daily increments to cumulative totals."""
    return f"""(
        SELECT state, county_fips_code, date, cases, deaths,
               coalesce(cases::BIGINT - lag(cases) OVER county, 0) AS daily_cases,
               coalesce(deaths::BIGINT - lag(deaths) OVER county, 0) AS daily_deaths
        FROM {totals}
        WINDOW county AS (
            PARTITION BY state, county_fips_code
            ORDER BY date, cases NULLS FIRST, deaths NULLS FIRST
        )
    )"""


def snap_to_zero_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


LATEST_REPORTS = """(
    SELECT * FROM county_reports
    WHERE state IS NOT NULL AND county_fips_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, county_fips_code, date ORDER BY received_at DESC, report_id DESC
    ) = 1
)"""

DISTINCT_DAYS = "(SELECT DISTINCT * FROM district_days)"

OBSERVED_DAYS = "(SELECT DISTINCT * FROM district_days WHERE deaths IS NOT NULL)"
