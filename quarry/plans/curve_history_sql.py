"""Reference SQL (DuckDB dialect) for the jobs over the curve history, over the raw table as a view."""

# One row per curve with its readings by slot, empty slots null, and the slots' source ids.
_REPAIRED = """deliveries AS (
  SELECT DISTINCT data_date, phase_flag, mp_id, meter_id, id, [*COLUMNS('^I[0-9]+$')] AS r
  FROM phase_curves WHERE phase_flag IS NOT NULL
), readings AS (
  SELECT data_date, phase_flag, mp_id, meter_id, id, generate_subscripts(r, 1) AS slot, unnest(r) AS x FROM deliveries
), slots AS (
  SELECT data_date, phase_flag, mp_id, meter_id, slot, max(id) AS id,
         max(id) FILTER (WHERE isfinite(x)) AS source, arg_max(x, id) FILTER (WHERE isfinite(x)) AS x
  FROM readings GROUP BY ALL
), around AS (
  SELECT *, max(CASE WHEN x IS NOT NULL THEN slot END) OVER before AS p, min(CASE WHEN x IS NOT NULL THEN slot END) OVER after AS q,
         last_value(x IGNORE NULLS) OVER before AS px, first_value(x IGNORE NULLS) OVER after AS qx
  FROM slots WINDOW before AS (PARTITION BY data_date, phase_flag, mp_id, meter_id ORDER BY slot ROWS UNBOUNDED PRECEDING),
    after AS (PARTITION BY data_date, phase_flag, mp_id, meter_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT *, CASE WHEN x IS NOT NULL THEN x WHEN q - p <= 5 THEN px + (qx - px) * (slot - p) / (q - p) END AS y FROM around
), repaired AS (
  SELECT data_date, phase_flag, mp_id, meter_id, max(id) AS id, list(y ORDER BY slot) AS readings,
         CAST(count(*) FILTER (WHERE source < id) AS INTEGER) AS n_older,
         CAST(count(*) FILTER (WHERE x IS NULL AND y IS NOT NULL) AS INTEGER) AS n_filled,
         CAST(count(*) FILTER (WHERE y IS NULL) AS INTEGER) AS n_missing
  FROM filled GROUP BY ALL
)"""

CURVE_REPAIR_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired"

LOAD_SHIFT_SQL = f"""WITH {_REPAIRED}, loads AS (
  SELECT mp_id, meter_id, data_date, list_sum(readings) / 96 AS load,
         row_number() OVER (PARTITION BY mp_id, meter_id ORDER BY data_date) AS i,
         count(*) OVER (PARTITION BY mp_id, meter_id) AS n
  FROM repaired WHERE phase_flag = '1' AND n_missing = 0
), cuts AS (
  SELECT a.mp_id, a.meter_id, a.data_date AS shift_date, a.n AS n_days,
         avg(b.load) FILTER (WHERE b.i < a.i) AS load_before, avg(b.load) FILTER (WHERE b.i >= a.i) AS load_after,
         var_pop(b.load) * a.n AS spread, max(abs(b.load)) AS largest,
         var_pop(b.load) FILTER (WHERE b.i < a.i) * (a.i - 1) + var_pop(b.load) FILTER (WHERE b.i >= a.i) * (a.n - a.i + 1) AS rest
  FROM loads a JOIN loads b USING (mp_id, meter_id) WHERE a.n >= 4 AND a.i BETWEEN 3 AND a.n - 1
  GROUP BY a.mp_id, a.meter_id, a.data_date, a.i, a.n
), rated AS (
  SELECT *, 1 - rest / spread AS explained FROM cuts WHERE spread > n_days * (1e-9 * largest) ** 2
)
SELECT mp_id, meter_id, shift_date, n_days, load_before, load_after, explained FROM (
  SELECT *, max(explained) OVER (PARTITION BY mp_id, meter_id) AS best FROM rated
) WHERE explained >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY mp_id, meter_id ORDER BY shift_date) = 1"""

COPIED_CURVES_SQL = f"""WITH {_REPAIRED}, curves AS (
  SELECT *, sqrt(list_var_pop(readings) * 96) AS swing FROM repaired
  WHERE phase_flag = '1' AND n_missing = 0 AND list_max(readings) - list_min(readings) > 1e-9 * greatest(abs(list_max(readings)), abs(list_min(readings)))
)
SELECT data_date, a.meter_id, b.meter_id AS other_meter_id,
       min(list_distance(a.readings, b.readings) / greatest(a.swing, b.swing)) AS distance
FROM curves a JOIN curves b USING (data_date) WHERE a.meter_id < b.meter_id
GROUP BY data_date, a.meter_id, b.meter_id HAVING distance <= 0.05"""
