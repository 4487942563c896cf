"""Reference SQL (DuckDB dialect) for the screening queries, over the raw tables as views.

The tests run these against the same Parquet tables and compare the results with the Spark
plans. They screen the default day: the latest load day with phase A curves delivered on
time, with the run clock at 02:00 UTC the next morning.
"""

DEFAULT_DAY_SQL = (
    "(SELECT max(dt) FROM phase_curves"
    " WHERE phase_flag = '1' AND data_date = CAST(strptime(dt, '%Y%m%d') AS DATE))"
)

# Shortest round-trip text of a double, written the Java way: plain decimals for magnitudes
# in [1e-3, 1e7) ("10.0", "0.3000000000000005"), otherwise one digit, a point, the remaining
# digits (at least one) and an exponent ("1.0E7", "1.5E-5").
_JAVA_DOUBLE = """list_transform([{v}], lambda v:
      CASE WHEN v IS NULL THEN NULL
           WHEN isnan(v) THEN 'NaN'
           WHEN v = 0 THEN '0.0'
           WHEN abs(v) >= 0.001 AND abs(v) < 10000000 THEN CAST(v AS VARCHAR)
           ELSE (CASE WHEN v < 0 THEN '-' ELSE '' END) || list_transform([CAST(abs(v) AS VARCHAR)], lambda s:
             list_transform([CASE WHEN contains(s, 'e') THEN replace(split_part(s, 'e', 1), '.', '')
                                  ELSE rtrim(ltrim(replace(s, '.', ''), '0'), '0') END], lambda d:
               left(d, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END || 'E' ||
               CAST(CASE WHEN contains(s, 'e') THEN CAST(split_part(s, 'e', 2) AS INTEGER)
                         WHEN abs(v) >= 1 THEN length(split_part(s, '.', 1)) - 1
                         ELSE -(length(split_part(s, '.', 2)) - length(ltrim(split_part(s, '.', 2), '0')) + 1)
                    END AS VARCHAR))[1])[1]
      END)[1]"""


def _java_double(expr: str) -> str:
    return _JAVA_DOUBLE.replace("{v}", expr)


def _judged(t: str = "0.5", u: str = "0.3") -> str:
    """CTEs from packed curves of the selected days to ``verdicts`` (dt kept)."""
    return f"""eligible AS (
  SELECT mp_id, cons_id FROM metering_points WHERE meas_mode = '1'
), packed AS (
  SELECT dt, id, phase_flag, mp_id, meter_id, coll_obj_id, [*COLUMNS('^I[0-9]+$')] AS r
  FROM phase_curves WHERE dt IN (SELECT dt FROM days)
), c AS (
  SELECT * FROM packed WHERE phase_flag = '3' AND mp_id IN (SELECT mp_id FROM eligible)
), a AS (
  SELECT * FROM packed WHERE phase_flag = '1'
), pairs AS (
  SELECT c.dt, a.meter_id, a.mp_id, c.mp_id AS c_mp_id, a.id AS a_id, c.id AS c_id,
         a.r AS a, c.r AS c, a.coll_obj_id AS a_coll_obj_id
  FROM c LEFT JOIN a ON a.dt = c.dt AND a.meter_id = c.meter_id
), j0 AS (
  SELECT *, coalesce(a IS NOT NULL AND c IS NOT NULL AND len(a) = 96 AND len(c) = 96
         AND len(list_filter(a, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
         AND len(list_filter(c, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false) AS valid
  FROM pairs
), j1 AS (
  SELECT *,
    CASE WHEN valid THEN greatest(list_max(a), list_max(c)) END AS ac_max,
    CASE WHEN valid THEN least(list_min(a), list_min(c)) END AS ac_min,
    CASE WHEN valid THEN list_reduce(a, lambda s, x: s + x) / 96.0 END AS a_mean,
    CASE WHEN valid THEN list_reduce(c, lambda s, x: s + x) / 96.0 END AS c_mean
  FROM j0
), j2 AS (
  SELECT *, least(a_mean, c_mean) AS fl FROM j1
), j3 AS (
  SELECT *,
    CASE WHEN valid THEN CAST(len(list_filter(range(1, 97),
         lambda i: a[i] >= fl AND c[i] >= fl)) AS INTEGER) END AS n_active,
    CASE WHEN valid THEN CAST(len(list_filter(range(1, 97),
         lambda i: a[i] >= fl AND c[i] >= fl AND coalesce(
           CASE WHEN greatest(a[i], c[i]) <> 0 THEN abs(a[i] - c[i]) / greatest(a[i], c[i]) >= CAST({t} AS DOUBLE)
                WHEN a[i] <> c[i] THEN true END, false))) AS INTEGER) END AS n_exceed
  FROM j2
), j4 AS (
  SELECT *, coalesce(valid AND n_exceed >= n_active * CAST({u} AS DOUBLE), false) AS flagged FROM j3
), verdicts AS (
  SELECT dt, meter_id, mp_id, c_mp_id, a_id, c_id, a, c, a_coll_obj_id, valid, flagged, n_active, n_exceed,
         ac_max, ac_min, a_mean, c_mean,
         CASE WHEN valid THEN (CASE WHEN flagged THEN '1#' ELSE '0#' END) ||
              array_to_string(list_transform([ac_max, ac_min, a_mean, c_mean], lambda n: {_java_double('n')}), ',')
              ELSE '0#' END AS judge
  FROM j4
)"""


_CLOCK_CTE = f"clock AS (SELECT strptime({DEFAULT_DAY_SQL}, '%Y%m%d') + INTERVAL 26 HOUR AS ts)"
_ONE_DAY = f"days AS (SELECT {DEFAULT_DAY_SQL} AS dt), {_CLOCK_CTE}"
_ALL_DAYS = f"days AS (SELECT DISTINCT dt FROM phase_curves), {_CLOCK_CTE}"
_CLOCK = "(SELECT ts FROM clock)"

_FINDINGS = f"""flagged AS (
  SELECT dt, meter_id, mp_id, split_part(judge, '#', 2) AS prob_desc FROM verdicts WHERE flagged
), findings AS (
  SELECT f.dt, '02' || strftime({_CLOCK}, '%Y%m%d%H%M%S') || '00' AS run_list_no,
         '02' || strftime({_CLOCK}, '%Y%m%d%H%M%S') AS record_no,
         k.org_no, m.bar_code, k.cons_no, {_CLOCK} AS analysis_time, f.prob_desc,
         '01' AS type_code, 'djqdmx_gggjbf' AS mdl_id, '01' AS mdl_source
  FROM flagged f
  LEFT JOIN meter_assets m ON m.meter_id = f.meter_id
  JOIN eligible p ON p.mp_id = f.mp_id
  JOIN (SELECT cons_id, org_no, cons_no FROM consumer_accounts WHERE cons_sort_code = '01') k ON k.cons_id = p.cons_id
)"""

PAIR_PHASES_SQL = f"""WITH {_ONE_DAY}, {_judged()}
SELECT meter_id, mp_id, c_mp_id, a_id, c_id, a, c FROM pairs"""

JUDGE_IMBALANCE_SQL = f"""WITH {_ONE_DAY}, {_judged()}
SELECT meter_id, mp_id, a_id, c_id, valid, flagged, n_active, n_exceed, ac_max, ac_min, a_mean, c_mean, judge
FROM verdicts"""

FLAGGED_METERS_SQL = f"""WITH {_ONE_DAY}, {_judged()}, {_FINDINGS}
SELECT meter_id, mp_id, prob_desc, {_CLOCK} AS analysis_time FROM flagged"""

FINDINGS_SQL = f"""WITH {_ONE_DAY}, {_judged()}, {_FINDINGS}
SELECT run_list_no, record_no, org_no, bar_code, cons_no, analysis_time, prob_desc, type_code, mdl_id, mdl_source
FROM findings"""

CURVES_IN_SCOPE_SQL = f"""WITH {_ONE_DAY}
SELECT c.id, c.phase_flag, c.mp_id, c.meter_id, p.cons_id
FROM phase_curves c JOIN metering_points p ON p.mp_id = c.mp_id
WHERE c.dt = (SELECT dt FROM days) AND p.meas_mode = '1'"""

STAGE_COUNTS_SQL = f"""WITH {_ONE_DAY}, {_judged()}
SELECT stage, n FROM (
  SELECT 'eligible_points' AS stage, (SELECT count(*) FROM eligible) AS n
  UNION ALL SELECT 'curves_in_scope', (SELECT count(*) FROM packed JOIN eligible USING (mp_id))
  UNION ALL SELECT 'phase_a', (SELECT count(*) FROM a WHERE EXISTS (SELECT 1 FROM c WHERE c.dt = a.dt AND c.meter_id = a.meter_id))
  UNION ALL SELECT 'phase_c', (SELECT count(*) FROM c)
  UNION ALL SELECT 'pairs', (SELECT count(*) FROM pairs)
  UNION ALL SELECT 'flagged', (SELECT count(*) FROM verdicts WHERE flagged)
)"""

LATEST_CURVES_SQL = """SELECT dt, phase_flag, mp_id, meter_id, max(id) AS id, count(*) AS n_rows
FROM phase_curves GROUP BY dt, phase_flag, mp_id, meter_id"""

PACK_CURVES_SQL = """WITH p AS (
  SELECT id, dt, phase_flag, mp_id, meter_id, [*COLUMNS('^I[0-9]+$')] AS readings FROM phase_curves
)
SELECT id, dt, phase_flag, mp_id, meter_id, readings,
       CAST(len(list_filter(readings, lambda x: x IS NULL)) AS INTEGER) AS n_null,
       len(list_filter(readings, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS complete
FROM p"""

LATEST_ONLY_FINDINGS_SQL = FINDINGS_SQL.replace(
    "), a AS (\n  SELECT * FROM packed WHERE phase_flag = '1'\n)",
    "), a AS (\n  SELECT DISTINCT * FROM packed WHERE phase_flag = '1'\n"
    "  QUALIFY id = max(id) OVER (PARTITION BY dt, mp_id, meter_id)\n)",
)

FINDINGS_BY_ORG_SQL = f"""WITH {_ONE_DAY}, {_judged()}, {_FINDINGS}
SELECT org_no, count(*) AS n_findings, count(DISTINCT cons_no) AS n_consumers,
       count(*) FILTER (WHERE bar_code IS NULL) AS n_null_bar_code
FROM findings GROUP BY org_no"""

FLAGGED_CONSUMERS_SQL = f"""WITH {_ONE_DAY}, {_judged()}, {_FINDINGS}
SELECT org_no, cons_no, count(*) AS n_findings, count(DISTINCT bar_code) AS n_bar_codes
FROM findings GROUP BY org_no, cons_no"""

THRESHOLD_SWEEP_SQL = f"""WITH {_ONE_DAY}, {_judged()}, grid AS (
  SELECT CAST(t AS DOUBLE) AS t, CAST(u AS DOUBLE) AS u
  FROM (VALUES (0.3), (0.4), (0.5), (0.6), (0.7)) tt(t) CROSS JOIN (VALUES (0.1), (0.2), (0.3), (0.4), (0.5)) uu(u)
), swept AS (
  SELECT g.t, g.u, j.valid, j.n_active,
         CASE WHEN j.valid THEN len(list_filter(range(1, 97), lambda i: j.a[i] >= j.fl AND j.c[i] >= j.fl AND coalesce(
           CASE WHEN greatest(j.a[i], j.c[i]) <> 0 THEN abs(j.a[i] - j.c[i]) / greatest(j.a[i], j.c[i]) >= g.t
                WHEN j.a[i] <> j.c[i] THEN true END, false))) END AS n_ex
  FROM j3 j CROSS JOIN grid g
), counted AS (
  SELECT t, u, count(*) FILTER (WHERE valid) AS n_valid,
         count(*) FILTER (WHERE valid AND n_ex >= n_active * u) AS n_flagged
  FROM swept GROUP BY t, u
)
SELECT g.t, g.u, coalesce(c.n_valid, 0) AS n_valid, coalesce(c.n_flagged, 0) AS n_flagged
FROM grid g LEFT JOIN counted c ON c.t = g.t AND c.u = g.u"""

TERMINAL_FLAG_RATES_SQL = f"""WITH {_ONE_DAY}, {_judged()}
SELECT a_coll_obj_id AS coll_obj_id, count(*) AS n_pairs, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE flagged) AS n_flagged,
       CASE WHEN count(*) FILTER (WHERE valid) > 0
            THEN CAST(count(*) FILTER (WHERE flagged) AS DOUBLE) / count(*) FILTER (WHERE valid) END AS flagged_share
FROM verdicts GROUP BY a_coll_obj_id"""

CURVE_COMPLETENESS_SQL = """WITH p AS (
  SELECT dt, phase_flag, mp_id, meter_id, data_date, [*COLUMNS('^I[0-9]+$')] AS r FROM phase_curves
), f AS (
  SELECT dt, phase_flag, mp_id, meter_id,
         len(list_filter(r, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS complete,
         len(list_filter(r, lambda x: x IS NULL)) > 0 AS with_null,
         len(list_filter(r, lambda x: x IS NOT NULL AND (isnan(x) OR isinf(x)))) > 0 AS nonfinite,
         data_date < CAST(strptime(dt, '%Y%m%d') AS DATE) AS late
  FROM p
), g AS (
  SELECT dt, phase_flag, mp_id, meter_id, count(*) AS n, count(*) FILTER (WHERE complete) AS n_complete,
         count(*) FILTER (WHERE with_null) AS n_with_null, count(*) FILTER (WHERE nonfinite) AS n_nonfinite,
         count(*) FILTER (WHERE late) AS n_late
  FROM f GROUP BY dt, phase_flag, mp_id, meter_id
)
SELECT dt, phase_flag, CAST(sum(n) AS BIGINT) AS n_curves, CAST(sum(n_complete) AS BIGINT) AS n_complete,
       CAST(sum(n_with_null) AS BIGINT) AS n_with_null, CAST(sum(n_nonfinite) AS BIGINT) AS n_nonfinite,
       CAST(sum(n - 1) AS BIGINT) AS n_superseded, CAST(sum(n_late) AS BIGINT) AS n_late
FROM g GROUP BY dt, phase_flag"""

SLOT_EXCEED_PROFILE_SQL = f"""WITH {_ONE_DAY}, {_judged()}, slots AS (
  SELECT CAST(unnest(range(1, 97)) AS INTEGER) AS slot
), x AS (
  SELECT s.slot, j.a[s.slot] >= j.fl AND j.c[s.slot] >= j.fl AS act,
         j.a[s.slot] >= j.fl AND j.c[s.slot] >= j.fl AND coalesce(
           CASE WHEN greatest(j.a[s.slot], j.c[s.slot]) <> 0
                THEN abs(j.a[s.slot] - j.c[s.slot]) / greatest(j.a[s.slot], j.c[s.slot]) >= CAST(0.5 AS DOUBLE)
                WHEN j.a[s.slot] <> j.c[s.slot] THEN true END, false) AS ex
  FROM j2 j CROSS JOIN slots s WHERE j.valid
), counted AS (
  SELECT slot, count(*) FILTER (WHERE act) AS n_active, count(*) FILTER (WHERE ex) AS n_exceed FROM x GROUP BY slot
)
SELECT s.slot, coalesce(c.n_active, 0) AS n_active, coalesce(c.n_exceed, 0) AS n_exceed
FROM slots s LEFT JOIN counted c ON c.slot = s.slot"""

REPEAT_OFFENDER_METERS_SQL = f"""WITH {_ALL_DAYS}, {_judged()}
SELECT meter_id, count(DISTINCT dt) AS days_flagged, min(dt) AS first_dt, max(dt) AS last_dt
FROM verdicts WHERE flagged GROUP BY meter_id HAVING count(DISTINCT dt) >= 3"""

BACKFILL_SQL = f"""WITH {_ALL_DAYS}, {_judged()}, {_FINDINGS}
SELECT dt, run_list_no, record_no || dt AS record_no, org_no, bar_code, cons_no, analysis_time, prob_desc,
       type_code, mdl_id, mdl_source
FROM findings"""

DAILY_SCREENING_SUMMARY_SQL = f"""WITH {_ALL_DAYS}, {_judged()}, {_FINDINGS}
SELECT d.dt,
  (SELECT count(*) FROM eligible) AS eligible_points,
  (SELECT count(*) FROM packed p JOIN eligible e ON e.mp_id = p.mp_id WHERE p.dt = d.dt) AS curves_in_scope,
  (SELECT count(*) FROM a WHERE a.dt = d.dt AND EXISTS (SELECT 1 FROM c WHERE c.dt = a.dt AND c.meter_id = a.meter_id)) AS phase_a,
  (SELECT count(*) FROM c WHERE c.dt = d.dt) AS phase_c,
  (SELECT count(*) FROM pairs WHERE pairs.dt = d.dt) AS pairs,
  (SELECT count(*) FROM verdicts v WHERE v.dt = d.dt AND v.valid) AS valid_pairs,
  (SELECT count(*) FROM verdicts v WHERE v.dt = d.dt AND v.flagged) AS flagged,
  (SELECT count(*) FROM findings f WHERE f.dt = d.dt) AS findings
FROM days d"""

STREAMING_VERDICTS_SQL = f"""WITH {_ALL_DAYS}, {_judged()}
SELECT dt, meter_id, mp_id, a_id, c_id, valid, flagged, n_active, n_exceed, ac_max, ac_min, a_mean, c_mean, judge
FROM verdicts"""

POINT_PAIR_HISTORY_SQL = f"""WITH {_ALL_DAYS}, {_judged()}, daily AS (
  SELECT c_mp_id AS mp_id, dt, count(*) AS n_pairs,
         count(*) FILTER (WHERE valid) AS n_valid,
         count(*) FILTER (WHERE flagged) AS n_flagged,
         max(CASE WHEN valid AND n_active > 0 THEN CAST(n_exceed AS DOUBLE) / n_active END) AS max_exceed_share
  FROM verdicts GROUP BY c_mp_id, dt
), marked AS (
  SELECT *, n_flagged > 0 AS is_flagged,
    date_diff('day', DATE '1970-01-01', CAST(strptime(dt, '%Y%m%d') AS DATE))
      - sum(CASE WHEN n_flagged > 0 THEN 1 ELSE 0 END) OVER (
          PARTITION BY mp_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM daily
)
SELECT mp_id, dt, n_pairs, n_valid, n_flagged, max_exceed_share,
  CASE WHEN is_flagged THEN CAST(count(*) OVER (
    PARTITION BY mp_id, is_flagged, streak ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
  ELSE 0 END AS flagged_run
FROM marked"""

SCREENING_COVERAGE_SQL = f"""WITH {_ALL_DAYS}, {_judged()}, known AS (
  SELECT mp_id FROM eligible WHERE cons_id IN (SELECT cons_id FROM consumer_accounts WHERE cons_sort_code = '01')
), judged AS (
  SELECT dt, meter_id, valid, flagged, flagged AND mp_id IN (SELECT mp_id FROM eligible) AS on_point,
         flagged AND mp_id IN (SELECT mp_id FROM known) AS found
  FROM verdicts WHERE meter_id IS NOT NULL
), best AS (
  SELECT dt, meter_id, min(CASE WHEN found THEN 1 WHEN on_point THEN 2 WHEN flagged THEN 3 WHEN valid THEN 4 ELSE 5 END) AS k
  FROM judged GROUP BY dt, meter_id
), delivered AS (
  SELECT dt, meter_id, count(*) FILTER (WHERE phase_flag = '3') AS n_c, count(*) FILTER (WHERE phase_flag = '1') AS n_a
  FROM phase_curves GROUP BY dt, meter_id
)
SELECT dt, meter_id, coalesce(['published', 'no_consumer', 'no_point', 'clear', 'unreadable'][k],
         CASE WHEN n_c = 0 THEN 'no_phase_c' WHEN n_a = 0 THEN 'no_phase_a' ELSE 'out_of_scope' END) AS outcome
FROM delivered LEFT JOIN best USING (dt, meter_id)"""

REGISTER_EXTRACT_SQL = f"""WITH {_ALL_DAYS}, {_judged()}, hit AS (
  SELECT DISTINCT dt, meter_id, mp_id FROM verdicts WHERE flagged
), m AS (
  SELECT h.dt, r.meter_id AS id FROM (SELECT DISTINCT dt, meter_id FROM hit) h JOIN meter_assets r USING (meter_id)
), p AS (
  SELECT h.dt, r.mp_id AS id, r.cons_id FROM (SELECT DISTINCT dt, mp_id FROM hit) h JOIN metering_points r USING (mp_id)
), k AS (
  SELECT h.dt, r.cons_id AS id FROM (SELECT DISTINCT dt, cons_id FROM p) h JOIN consumer_accounts r USING (cons_id)
)
SELECT dt, 'meter_assets' AS register, id, count(*) AS n_rows FROM m GROUP BY dt, id
UNION ALL SELECT dt, 'metering_points', id, count(*) FROM p GROUP BY dt, id
UNION ALL SELECT dt, 'consumer_accounts', id, count(*) FROM k GROUP BY dt, id"""

_LATEST_ONLY_KEYS = f"""WITH {_ALL_DAYS}, {_judged()}, {_FINDINGS}
SELECT DISTINCT dt, org_no, bar_code, cons_no, prob_desc FROM findings""".replace(
    "), a AS (\n  SELECT * FROM packed WHERE phase_flag = '1'\n)",
    "), a AS (\n  SELECT DISTINCT * FROM packed WHERE phase_flag = '1'\n"
    "  QUALIFY id = max(id) OVER (PARTITION BY dt, mp_id, meter_id)\n)",
)

LATE_CURVE_IMPACT_SQL = f"""WITH late AS (
  SELECT * REPLACE (strftime(data_date, '%Y%m%d') AS dt) FROM phase_curves WHERE strftime(data_date, '%Y%m%d') < dt
), with_late AS (
  SELECT * FROM phase_curves UNION ALL SELECT * FROM late
), before AS ({_LATEST_ONLY_KEYS}
), after AS ({_LATEST_ONLY_KEYS.replace("FROM phase_curves WHERE dt IN", "FROM with_late WHERE dt IN")}
), gained AS (SELECT * FROM after EXCEPT SELECT * FROM before
), lost AS (SELECT * FROM before EXCEPT SELECT * FROM after
)
SELECT d.dt, (SELECT count(*) FROM late x WHERE x.dt = d.dt) AS late_curves,
       (SELECT count(*) FROM before x WHERE x.dt = d.dt) AS findings,
       (SELECT count(*) FROM gained x WHERE x.dt = d.dt) AS gained,
       (SELECT count(*) FROM lost x WHERE x.dt = d.dt) AS lost
FROM (SELECT DISTINCT dt FROM phase_curves) d"""
