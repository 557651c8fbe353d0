"""DuckDB reference queries for the jobs in ``district_inputs``."""

from seriescast.plans.tables_sql import DISTINCT_DAYS, OBSERVED_DAYS, snap_to_zero_sql

_CONTINUOUS_REGRESSORS = ("cases", "temperature", "humidity", "vaccine_pct")
_REGRESSORS = (*_CONTINUOUS_REGRESSORS, "restrictions")
_FINITE_VALUES = ", ".join(
    [
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS {name}"
        for name in _CONTINUOUS_REGRESSORS
    ]
    + ["restrictions"]
)

_FUTURE_DAYS = """(
    SELECT district_id, last_date + horizon::INTEGER AS date, horizon::INTEGER AS horizon
    FROM (
        SELECT district_id, max(date) AS last_date, unnest(range(1, 91)) AS horizon
        FROM district_days GROUP BY district_id
    )
)"""

_ROW_NUMBER_FROM_END = "row_number() OVER (PARTITION BY district_id ORDER BY date DESC)::INTEGER AS from_end"

COVERAGE = f"""
    SELECT district_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
           coalesce(max(gap), 0)::INTEGER AS longest_gap, count(deaths) AS n_obs,
           max(observed) AS last_observed,
           CASE WHEN count(deaths) < 2 THEN 'too_short'
                WHEN count(DISTINCT deaths) = 1 THEN 'constant' ELSE 'ok' END AS status,
           coalesce(max(observed) - min(observed) >= 720, false) AS can_backtest
    FROM (
        SELECT *, CASE WHEN deaths IS NOT NULL THEN date END AS observed,
               date - lag(date) OVER (PARTITION BY district_id ORDER BY date) - 1 AS gap
        FROM {DISTINCT_DAYS}
    )
    GROUP BY district_id
"""

TAIL = f"""
    SELECT district_id, date, from_end,
           CASE WHEN from_end <= 90 THEN 'last' ELSE 'before' END AS period, deaths, cases
    FROM (SELECT *, {_ROW_NUMBER_FROM_END} FROM {DISTINCT_DAYS}) WHERE from_end <= 180
"""

PERIOD_CHANGE = f"""
    SELECT district_id, max(date) AS date,
           count(*) FILTER (from_end <= 90) AS n_recent,
           count(*) FILTER (from_end BETWEEN 91 AND 180) AS n_earlier,
           avg(deaths) FILTER (from_end <= 90) AS recent_mean,
           avg(deaths) FILTER (from_end BETWEEN 91 AND 180) AS earlier_mean,
           (recent_mean - earlier_mean) / nullif(earlier_mean, 0) AS mean_change
    FROM (SELECT *, {_ROW_NUMBER_FROM_END} FROM {OBSERVED_DAYS}) GROUP BY district_id
"""

CALENDAR = f"""
    SELECT district_id, date, false AS is_future, NULL::INTEGER AS horizon FROM {DISTINCT_DAYS}
    UNION ALL SELECT district_id, date, true, horizon FROM {_FUTURE_DAYS}
"""

REGRESSOR_FRAME = f"""
    SELECT district_id, date, 'observed' AS source, {_FINITE_VALUES} FROM {DISTINCT_DAYS}
    UNION ALL
    SELECT district_id, date, CASE WHEN scenario IS NULL THEN 'missing' ELSE 'planned' END,
           {_FINITE_VALUES}
    FROM {_FUTURE_DAYS}
    LEFT JOIN (SELECT DISTINCT * FROM district_plans WHERE scenario = 'base')
        USING (district_id, date)
"""

PLAN_GAPS = f"""
    SELECT district_id, scenario, date,
           CASE WHEN is_planned THEN 'no_value' ELSE 'no_row' END AS reason,
           {" + ".join(f"({name} IS NULL)::INTEGER" for name in _REGRESSORS)} AS n_missing
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM district_plans)) AS scenario
        FROM {_FUTURE_DAYS}
    )
    LEFT JOIN (
        SELECT DISTINCT district_id, scenario, date, true AS is_planned, {_FINITE_VALUES}
        FROM district_plans
    ) USING (district_id, scenario, date)
    WHERE n_missing > 0
"""

SCALED_SERIES = f"""
    SELECT district_id, date, t, y_scale, deaths / y_scale AS y_scaled
    FROM (
        SELECT district_id, date,
               (date - min(date) OVER series)
                   / nullif(max(date) OVER series - min(date) OVER series, 0) AS t,
               coalesce(nullif(max(abs(deaths)) OVER series, 0), 1)::DOUBLE AS y_scale, deaths
        FROM {OBSERVED_DAYS} WINDOW series AS (PARTITION BY district_id)
    )
"""

CHANGEPOINT_GRID = f"""
    WITH series AS (
        SELECT district_id, list(date ORDER BY date) AS dates, count(*) * 4 // 5 AS h,
               least(25, h - 1) AS s
        FROM {OBSERVED_DAYS} GROUP BY district_id
    )
    SELECT district_id, j::INTEGER AS j, dates[round(j * (h - 1) / s)::INTEGER + 1] AS date,
           (date - dates[1]) / (dates[-1] - dates[1]) AS t
    FROM (SELECT *, unnest(range(1, s + 1)) AS j FROM series)
"""

_FOURIER_COLUMNS = ", ".join(
    snap_to_zero_sql(
        f"{trig_fn}(2 * pi() * {n} * (date - DATE '1970-01-01') / {period})"
    )
    + f" AS {name}_{trig_fn}_{n}"
    for name, period, order in (("weekly", 7, 3), ("yearly", 365.25, 10))
    for n in range(1, order + 1)
    for trig_fn in ("sin", "cos")
)

SEASONAL_TERMS = f"SELECT district_id, date, {_FOURIER_COLUMNS} FROM {DISTINCT_DAYS}"

_REGRESSOR_VALUES = " UNION ALL ".join(
    f"SELECT district_id, date, '{name}' AS regressor, {name}::DOUBLE AS value FROM {OBSERVED_DAYS}"
    for name in _REGRESSORS
)

STANDARDIZED_REGRESSORS = f"""
    WITH usable AS (SELECT * FROM ({_REGRESSOR_VALUES}) WHERE isfinite(value)),
    moments AS (
        SELECT district_id, regressor,
               min(value) = max(value) OR bool_and(value IN (0, 1)) AS left_alone,
               CASE WHEN left_alone THEN 0 ELSE avg(value) END AS mean,
               CASE WHEN left_alone THEN 1 ELSE stddev_samp(value) END AS spread
        FROM usable GROUP BY district_id, regressor
    )
    SELECT district_id, date, regressor, {snap_to_zero_sql("mean")} AS centre, spread,
           {snap_to_zero_sql("(value - mean) / spread")} AS z
    FROM usable JOIN moments USING (district_id, regressor)
"""
