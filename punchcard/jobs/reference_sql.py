"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over views named after the attendance tables.
The test suite runs it in DuckDB and compares the rows with the Spark job of the same
name; it is a specification written in another engine, not an execution path.
"""

# Valid archived sessions and the day rows computed from them.
_DAYS = """
WITH valid AS (
  SELECT emp_id,
         CAST(login_time AS BIGINT) AS login_ms,
         CAST(logout_time AS BIGINT) AS logout_ms,
         source_file
  FROM badge_sessions
  WHERE emp_id IS NOT NULL
    AND regexp_full_match(login_time, '-?[0-9]+') AND try_cast(login_time AS BIGINT) IS NOT NULL
    AND regexp_full_match(logout_time, '-?[0-9]+') AND try_cast(logout_time AS BIGINT) IS NOT NULL
),
sessions AS (
  SELECT *, DATE '1970-01-01' + CAST((login_ms - (((login_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS work_date
  FROM valid
),
days AS (
  SELECT emp_id, work_date,
         strftime(work_date, '%Y-%m-%d') AS period,
         CAST(sum(logout_ms - login_ms) AS BIGINT) AS working_ms,
         CAST(30600000 - sum(logout_ms - login_ms) AS BIGINT) AS absent_ms,
         min(login_ms) AS arrival_ms,
         ((min(login_ms) % 86400000) + 86400000) % 86400000 AS arrival_tod_ms,
         max(logout_ms) AS last_logout_ms
  FROM sessions GROUP BY emp_id, work_date
)
"""

_AS_OF = ", as_of AS (SELECT max(work_date) AS d FROM days)\n"

SESSION_DURATIONS = _DAYS + """
SELECT emp_id, login_ms, logout_ms, logout_ms - login_ms AS duration_ms, work_date, source_file FROM sessions
"""

DAILY_SUMMARY = _DAYS + """
SELECT emp_id, work_date, period, working_ms, absent_ms, arrival_ms, arrival_tod_ms FROM days
"""

DAILY_HEADCOUNT = _DAYS + """
SELECT work_date, count(DISTINCT emp_id) AS headcount FROM sessions GROUP BY work_date
"""

WEEKLY_SUMMARY = _DAYS + """
SELECT emp_id, date_trunc('week', work_date)::DATE AS period_start,
       strftime(date_trunc('week', work_date)::DATE, '%G-W%V') AS period,
       CAST(sum(working_ms) AS BIGINT) AS working_ms, CAST(sum(absent_ms) AS BIGINT) AS absent_ms,
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT) AS arrival_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS arrival_tod_ms,
       count(*) AS days_present
FROM days GROUP BY 1, 2, 3
"""

MONTHLY_SUMMARY = _DAYS + """
SELECT emp_id, date_trunc('month', work_date)::DATE AS period_start,
       strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR) AS period,
       CAST(sum(working_ms) AS BIGINT) AS working_ms, CAST(sum(absent_ms) AS BIGINT) AS absent_ms,
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT) AS arrival_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS arrival_tod_ms,
       count(*) AS days_present
FROM days GROUP BY 1, 2, 3
"""

LOCAL_TIME_SUMMARY = _DAYS + """
, clock AS (
  SELECT *, timezone('Australia/Sydney', timezone('UTC', epoch_ms(login_ms))) AS shown FROM sessions
), local_days AS (
  SELECT emp_id, shown::DATE AS d, sum(logout_ms - login_ms) AS working_ms, min(login_ms) AS arrival_ms,
         arg_min(epoch_ms(shown) - epoch_ms(shown::DATE::TIMESTAMP), login_ms) AS tod
  FROM clock GROUP BY emp_id, shown::DATE
)
SELECT emp_id, 'day' AS grain, d AS period_start, strftime(d, '%Y-%m-%d') AS period, CAST(working_ms AS BIGINT) AS working_ms,
       CAST(30600000 - working_ms AS BIGINT) AS absent_ms, arrival_ms, tod AS arrival_tod_ms
FROM local_days
UNION ALL
SELECT emp_id, 'month', date_trunc('month', d)::DATE, strftime(d, '%Y') || '-' || CAST(month(d) AS VARCHAR),
       CAST(sum(working_ms) AS BIGINT), CAST(sum(30600000 - working_ms) AS BIGINT),
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT), CAST(floor(quantile_cont(tod, 0.5)) AS BIGINT)
FROM local_days GROUP BY ALL
"""

MEDIAN_ARRIVAL = _DAYS + """
SELECT emp_id, count(*) AS days_present,
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT) AS median_arrival_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days GROUP BY emp_id
"""

ARRIVAL_HISTORY = _DAYS + """
SELECT emp_id, work_date, arrival_ms,
       row_number() OVER (PARTITION BY emp_id ORDER BY arrival_ms, work_date) AS arrival_rank,
       count(*) OVER (PARTITION BY emp_id) AS days_present
FROM days
"""

SUMMARY_EXPORT = _DAYS + """
SELECT emp_id AS empid, working_ms AS workingtime, absent_ms AS absenttime, arrival_ms AS arrivaltime, period FROM days
UNION ALL
SELECT emp_id, CAST(sum(working_ms) AS BIGINT), CAST(sum(absent_ms) AS BIGINT),
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT),
       strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR)
FROM days GROUP BY emp_id, strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR)
"""

WEEK_OVER_WEEK_CHANGE = _DAYS + """
, weeks AS (
  SELECT emp_id, date_trunc('week', work_date)::DATE AS period_start, CAST(sum(working_ms) AS BIGINT) AS working_ms
  FROM days GROUP BY 1, 2
)
SELECT w.emp_id, w.period_start, w.working_ms, p.working_ms AS prev_working_ms, w.working_ms - p.working_ms AS change_ms
FROM weeks w LEFT JOIN weeks p ON p.emp_id = w.emp_id AND p.period_start = w.period_start - INTERVAL 7 DAY
"""

_HORIZONS = _AS_OF + """
, h AS (
  SELECT days.*, n AS horizon_days
  FROM days, as_of, (VALUES (7), (30), (60), (90)) hz(n)
  WHERE days.work_date <= as_of.d AND days.work_date >= as_of.d - (n - 1)
)
"""

TRAILING_AVG_WORKING = _DAYS + _HORIZONS + """
SELECT emp_id, CAST(horizon_days AS INTEGER) AS horizon_days, count(*) AS days_present,
       CAST(sum(working_ms) AS BIGINT) AS total_working_ms, sum(working_ms) / count(*) AS avg_working_ms
FROM h GROUP BY 1, 2
"""

TRAILING_AVG_ABSENT = _DAYS + _HORIZONS + """
SELECT emp_id, CAST(horizon_days AS INTEGER) AS horizon_days, count(*) AS days_present,
       CAST(sum(absent_ms) AS BIGINT) AS total_absent_ms, sum(absent_ms) / count(*) AS avg_absent_ms
FROM h GROUP BY 1, 2
"""

EXPECTED_ARRIVAL = _DAYS + _HORIZONS + """
SELECT emp_id, CAST(horizon_days AS INTEGER) AS horizon_days, count(*) AS days_present,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS expected_arrival_tod_ms
FROM h WHERE horizon_days >= 30 GROUP BY 1, 2
"""

TRAILING_EMPLOYEE_REPORT = _DAYS + _HORIZONS + """
SELECT emp_id, CAST(h.horizon_days AS INTEGER) AS horizon_days, count(*) AS days_present,
       sum(working_ms) / count(*) AS avg_working_ms, sum(absent_ms) / count(*) AS avg_absent_ms,
       CASE WHEN h.horizon_days >= 30 THEN CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) END AS expected_arrival_tod_ms
FROM h GROUP BY emp_id, h.horizon_days
"""

TRAILING_AVG_FIXED_DIVISOR = _DAYS + _HORIZONS + """
, t AS (
  SELECT emp_id, horizon_days, CAST(sum(working_ms) AS BIGINT) AS total_working_ms,
         CAST(sum(absent_ms) AS BIGINT) AS total_absent_ms
  FROM h GROUP BY 1, 2
), bd AS (
  SELECT n, count(*) FILTER (WHERE isodow(cd) <= 5) AS business_days
  FROM as_of, (VALUES (7), (30), (60), (90)) hz(n),
       LATERAL (SELECT unnest(generate_series(as_of.d - (n - 1), as_of.d, INTERVAL 1 DAY))::DATE AS cd)
  GROUP BY n
)
SELECT emp_id, CAST(horizon_days AS INTEGER) AS horizon_days, total_working_ms, total_absent_ms, business_days,
       total_working_ms / horizon_days AS avg_working_per_calendar_day,
       total_absent_ms / horizon_days AS avg_absent_per_calendar_day,
       CASE WHEN business_days > 0 THEN total_working_ms / business_days END AS avg_working_per_business_day,
       CASE WHEN business_days > 0 THEN total_absent_ms / business_days END AS avg_absent_per_business_day
FROM t JOIN bd ON bd.n = t.horizon_days
"""

_ORG = _DAYS + _HORIZONS + """
, o AS (
  SELECT horizon_days, count(DISTINCT work_date) AS dates_present, count(DISTINCT emp_id) AS employees,
         count(*) AS employee_days, CAST(sum(working_ms) AS BIGINT) AS total_working_ms,
         CAST(sum(absent_ms) AS BIGINT) AS total_absent_ms
  FROM h WHERE horizon_days IN (7, 30) GROUP BY 1
)
"""

ORG_AVG_WORKING = _ORG + """
SELECT CAST(horizon_days AS INTEGER) AS horizon_days, dates_present, employee_days, total_working_ms,
       total_working_ms / dates_present AS avg_working_per_date,
       total_working_ms / employee_days AS avg_working_per_employee_day
FROM o
"""

ORG_AVG_ABSENT = _ORG + """
SELECT CAST(horizon_days AS INTEGER) AS horizon_days, dates_present, employee_days, total_absent_ms,
       total_absent_ms / dates_present AS avg_absent_per_date,
       total_absent_ms / employee_days AS avg_absent_per_employee_day
FROM o
"""

ORG_TRAILING_REPORT = _ORG + """
SELECT CAST(horizon_days AS INTEGER) AS horizon_days, dates_present, employees, employee_days,
       total_working_ms, total_absent_ms,
       total_working_ms / dates_present AS avg_working_per_date,
       total_absent_ms / dates_present AS avg_absent_per_date,
       total_working_ms / employee_days AS avg_working_per_employee_day,
       total_absent_ms / employee_days AS avg_absent_per_employee_day
FROM o
"""

ROLLING_TRAILING_AVERAGES = _DAYS + """
SELECT d.emp_id, d.work_date, CAST(n AS INTEGER) AS horizon_days, count(*) AS days_present,
       sum(p.working_ms) / count(*) AS avg_working_ms, sum(p.absent_ms) / count(*) AS avg_absent_ms,
       CAST(floor(quantile_cont(p.arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days d, (VALUES (7), (30), (60), (90)) hz(n), days p
WHERE p.emp_id = d.emp_id AND p.work_date <= d.work_date AND p.work_date >= d.work_date - (n - 1)
GROUP BY 1, 2, 3
"""

TOP_WORKING_EMPLOYEES = _DAYS + _AS_OF + """
, t AS (
  SELECT emp_id, CAST(sum(working_ms) AS BIGINT) AS total_working_ms, count(*) AS days_present
  FROM days, as_of WHERE work_date <= as_of.d AND work_date >= as_of.d - 29 GROUP BY emp_id
)
SELECT CAST(rank AS INTEGER) AS rank, emp_id, total_working_ms, days_present FROM (
  SELECT row_number() OVER (ORDER BY total_working_ms DESC, emp_id ASC) AS rank, * FROM t
) WHERE rank <= 10
"""

SHIFT_COMPLIANCE = _DAYS + """
SELECT emp_id, work_date, arrival_tod_ms, last_logout_ms,
       arrival_tod_ms < 32400000 AS early, arrival_tod_ms > 39600000 AS late,
       last_logout_ms > (work_date - DATE '1970-01-01') * CAST(86400000 AS BIGINT) + 64800000 AS stayed_late
FROM days
"""

PUNCTUALITY_MONTHLY = _DAYS + """
SELECT emp_id, date_trunc('month', work_date)::DATE AS period_start, count(*) AS days_present,
       count(*) FILTER (WHERE arrival_tod_ms < 32400000) AS early_days,
       count(*) FILTER (WHERE arrival_tod_ms > 39600000) AS late_days,
       count(*) FILTER (WHERE last_logout_ms > (work_date - DATE '1970-01-01') * CAST(86400000 AS BIGINT) + 64800000) AS stayed_late_days
FROM days GROUP BY 1, 2
"""

OVERTIME_DAYS = _DAYS + """
SELECT emp_id, date_trunc('month', work_date)::DATE AS period_start, count(*) AS days_present,
       count(*) FILTER (WHERE absent_ms < 0) AS overtime_days,
       CAST(coalesce(sum(-absent_ms) FILTER (WHERE absent_ms < 0), 0) AS BIGINT) AS overtime_ms
FROM days GROUP BY 1, 2
"""

WEEKEND_WORK = _DAYS + """
SELECT emp_id, date_trunc('month', work_date)::DATE AS period_start, count(*) AS weekend_days,
       CAST(sum(working_ms) AS BIGINT) AS weekend_working_ms
FROM days WHERE isodow(work_date) >= 6 GROUP BY 1, 2
"""

ARRIVAL_DISTRIBUTION = _DAYS + """
SELECT date_trunc('month', work_date)::DATE AS period_start,
       CAST(arrival_tod_ms // 900000 * 900000 AS BIGINT) AS bucket_start_tod_ms, count(*) AS day_rows
FROM days GROUP BY 1, 2
"""

ORG_DAILY_SUMMARY = _DAYS + """
SELECT work_date, count(DISTINCT emp_id) AS headcount, CAST(sum(working_ms) AS BIGINT) AS total_working_ms,
       CAST(sum(absent_ms) AS BIGINT) AS total_absent_ms, sum(working_ms) / count(DISTINCT emp_id) AS avg_working_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days GROUP BY work_date
"""

ORG_MONTHLY_SUMMARY = _DAYS + """
SELECT date_trunc('month', work_date)::DATE AS period_start,
       strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR) AS period,
       count(DISTINCT emp_id) AS employees, count(*) AS day_rows,
       CAST(sum(working_ms) AS BIGINT) AS total_working_ms, CAST(sum(absent_ms) AS BIGINT) AS total_absent_ms,
       sum(working_ms) / count(*) AS avg_working_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days GROUP BY 1, 2
"""

DEPT_MONTHLY_SUMMARY = _DAYS + """
, roster AS (
  SELECT emp_id, upper(regexp_replace(dept_code, '^\\s+|\\s+$', '', 'g')) AS dept_code FROM staff
)
SELECT r.dept_code, dp.dept_name, date_trunc('month', d.work_date)::DATE AS period_start,
       count(DISTINCT d.emp_id) AS employees, count(*) AS day_rows,
       CAST(sum(d.working_ms) AS BIGINT) AS total_working_ms, sum(d.working_ms) / count(*) AS avg_working_ms,
       CAST(floor(quantile_cont(d.arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days d JOIN roster r ON r.emp_id = d.emp_id
LEFT JOIN departments dp ON dp.dept_code = r.dept_code
GROUP BY 1, 2, 3
"""

_RANGE = """
, rng AS (SELECT min(work_date) AS lo, max(work_date) AS hi FROM sessions)
, emp AS (
  SELECT s.emp_id, upper(regexp_replace(s.dept_code, '^\\s+|\\s+$', '', 'g')) AS dept_code,
         greatest(s.hired_on, rng.lo) AS emp_from, least(coalesce(s.left_on, rng.hi), rng.hi) AS emp_to
  FROM staff s, rng
)
, present AS (SELECT DISTINCT emp_id, work_date FROM sessions)
"""

DEPT_DAILY_HEADCOUNT = _DAYS + _RANGE + """
, cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM rng)
SELECT e.dept_code, cal.d AS work_date, count(*) AS rostered,
       count(p.emp_id) AS present
FROM cal JOIN emp e ON cal.d BETWEEN e.emp_from AND e.emp_to
LEFT JOIN present p ON p.emp_id = e.emp_id AND p.work_date = cal.d
GROUP BY 1, 2
"""

ATTENDANCE_RATE = _DAYS + _RANGE + """
, cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM rng)
, bd AS (SELECT d FROM cal WHERE isodow(d) <= 5)
, per AS (
  SELECT e.emp_id, count(bd.d) AS employed_days, count(p.emp_id) AS present_days
  FROM emp e LEFT JOIN bd ON bd.d BETWEEN e.emp_from AND e.emp_to
  LEFT JOIN present p ON p.emp_id = e.emp_id AND p.work_date = bd.d
  GROUP BY e.emp_id
)
SELECT emp_id, employed_days, present_days,
       CASE WHEN employed_days > 0 THEN present_days / employed_days END AS rate
FROM per
"""

NO_SHOW_DAYS = _DAYS + _RANGE + """
, cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM rng)
SELECT DISTINCT e.emp_id, cal.d AS work_date
FROM emp e JOIN cal ON cal.d BETWEEN e.emp_from AND e.emp_to
WHERE isodow(cal.d) <= 5
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.emp_id = e.emp_id AND p.work_date = cal.d)
"""

ATTENDANCE_STREAKS = _DAYS + """
, wd AS (SELECT emp_id, work_date FROM days WHERE isodow(work_date) <= 5)
, idx AS (
  SELECT emp_id, work_date,
         ((work_date - DATE '1970-01-05') // 7) * 5 + least(((work_date - DATE '1970-01-05') % 7 + 7) % 7, 5)
         - row_number() OVER (PARTITION BY emp_id ORDER BY work_date) AS run
  FROM wd
)
SELECT emp_id, min(work_date) AS streak_start, max(work_date) AS streak_end, count(*) AS business_days
FROM idx GROUP BY emp_id, run
"""

UNKNOWN_BADGE_IDS = _DAYS + """
, seen AS (
  SELECT emp_id, count(*) AS sessions, min(work_date) AS first_work_date, max(work_date) AS last_work_date
  FROM sessions GROUP BY emp_id
)
, likely AS (
  SELECT lower(regexp_replace(emp_id, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')) AS k, min(emp_id) AS likely_emp_id
  FROM staff GROUP BY 1
)
SELECT s.emp_id, s.sessions, s.first_work_date, s.last_work_date, l.likely_emp_id
FROM seen s LEFT JOIN likely l ON l.k = lower(regexp_replace(s.emp_id, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'))
WHERE s.emp_id NOT IN (SELECT emp_id FROM staff WHERE emp_id IS NOT NULL)
"""

_POSITIVE = _DAYS + """
, pos AS (
  SELECT emp_id, work_date, login_ms, logout_ms, row_number() OVER () AS sid
  FROM sessions WHERE logout_ms > login_ms
)
"""

SESSION_OVERLAPS = _POSITIVE + """
, pairs AS (
  SELECT a.emp_id, a.work_date, count(*) AS overlap_pairs
  FROM pos a JOIN pos b ON a.emp_id = b.emp_id AND a.work_date = b.work_date AND a.sid < b.sid
   AND a.login_ms < b.logout_ms AND b.login_ms < a.logout_ms
  GROUP BY 1, 2
)
, conc AS (
  SELECT a.emp_id, a.work_date, a.sid, count(*) AS open_now
  FROM pos a JOIN pos b ON a.emp_id = b.emp_id AND a.work_date = b.work_date
   AND b.login_ms <= a.login_ms AND a.login_ms < b.logout_ms
  GROUP BY 1, 2, 3
)
SELECT p.emp_id, p.work_date, p.overlap_pairs, max(c.open_now) AS max_concurrent
FROM pairs p JOIN conc c ON c.emp_id = p.emp_id AND c.work_date = p.work_date
GROUP BY 1, 2, 3
"""

PRESENCE_TIME = _POSITIVE + """
, ordered AS (
  SELECT *, max(logout_ms) OVER (PARTITION BY emp_id, work_date ORDER BY login_ms, logout_ms
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM pos
)
, pieces AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR login_ms > prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY emp_id, work_date ORDER BY login_ms, logout_ms ROWS UNBOUNDED PRECEDING) AS piece
  FROM ordered
)
, spans AS (
  SELECT emp_id, work_date, piece, max(logout_ms) - min(login_ms) AS len FROM pieces GROUP BY 1, 2, 3
)
, basics AS (
  SELECT emp_id, work_date, count(*) AS sessions, min(login_ms) AS first_login, max(logout_ms) AS last_logout
  FROM pos GROUP BY 1, 2
)
SELECT b.emp_id, b.work_date, b.sessions, b.first_login, b.last_logout,
       CAST(s.covered AS BIGINT) AS covered_ms, CAST(b.last_logout - b.first_login - s.covered AS BIGINT) AS break_ms,
       s.n - 1 AS breaks
FROM basics b JOIN (SELECT emp_id, work_date, sum(len) AS covered, count(*) AS n FROM spans GROUP BY 1, 2) s
  ON s.emp_id = b.emp_id AND s.work_date = b.work_date
"""

SESSION_QUALITY_BY_FILE = """
WITH t AS (
  SELECT *,
    emp_id IS NOT NULL AS has_emp,
    CASE WHEN regexp_full_match(login_time, '-?[0-9]+') THEN try_cast(login_time AS BIGINT) END AS li,
    CASE WHEN regexp_full_match(logout_time, '-?[0-9]+') THEN try_cast(logout_time AS BIGINT) END AS lo
  FROM badge_sessions
), v AS (
  SELECT *, has_emp AND li IS NOT NULL AND lo IS NOT NULL AS ok,
    DATE '1970-01-01' + CAST((li - (((li % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS ld,
    DATE '1970-01-01' + CAST((lo - (((lo % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS od
  FROM t
), d AS (
  SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT emp_id, login_time, logout_time, door, source_file FROM badge_sessions) GROUP BY 1
)
SELECT v.source_file, count(*) AS rows,
  count(*) FILTER (WHERE NOT has_emp) AS null_emp,
  count(*) FILTER (WHERE has_emp AND NOT ok) AS bad_time,
  count(*) FILTER (WHERE ok) AS valid,
  count(*) FILTER (WHERE ok AND lo < li) AS reversed,
  count(*) FILTER (WHERE ok AND lo = li) AS zero_length,
  count(*) FILTER (WHERE ok AND od > ld) AS overnight,
  count(*) FILTER (WHERE ok AND ld < CAST(substr(v.source_file, 1, 10) AS DATE)) AS late,
  count(*) - any_value(d.n_distinct) AS repeated
FROM v JOIN d ON d.source_file = v.source_file
GROUP BY v.source_file
"""

LATE_ARRIVAL_LAG = _DAYS + """
SELECT CAST(CAST(substr(source_file, 1, 10) AS DATE) - work_date AS INTEGER) AS lag_days,
       count(*) AS sessions, count(DISTINCT emp_id) AS employees
FROM sessions GROUP BY 1
"""

_STORE_DAYS = """
, store AS (SELECT DISTINCT * FROM summary_store)
, sd AS (
  SELECT empid, period, workingtime, absenttime, arrivaltime, CAST(period AS DATE) AS work_date
  FROM store WHERE regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period AS DATE) IS NOT NULL
)
"""

RECONCILE_DAY_ROWS = _DAYS + _STORE_DAYS + """
, rng AS (SELECT min(work_date) AS lo, max(work_date) AS hi FROM sd)
, c AS (SELECT days.* FROM days, rng WHERE work_date BETWEEN rng.lo AND rng.hi)
SELECT coalesce(sd.empid, c.emp_id) AS emp_id, coalesce(sd.work_date, c.work_date) AS work_date,
       CASE WHEN sd.empid IS NULL THEN 'missing_in_store'
            WHEN c.emp_id IS NULL THEN 'missing_in_sessions'
            ELSE 'different' END AS status,
       sd.workingtime AS stored_working_ms, c.working_ms AS computed_working_ms,
       sd.arrivaltime AS stored_arrival_ms, c.arrival_ms AS computed_arrival_ms
FROM sd FULL OUTER JOIN c ON sd.empid = c.emp_id AND sd.work_date = c.work_date
WHERE sd.empid IS NULL OR c.emp_id IS NULL
   OR sd.workingtime IS DISTINCT FROM c.working_ms
   OR sd.absenttime IS DISTINCT FROM c.absent_ms
   OR sd.arrivaltime IS DISTINCT FROM c.arrival_ms
"""

STALE_MONTH_ROWS = "WITH dummy AS (SELECT 1)" + _STORE_DAYS + """
, ds AS (
  SELECT empid, strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR) AS period,
         count(*) AS day_rows, CAST(sum(workingtime) AS BIGINT) AS day_working_ms,
         CAST(sum(absenttime) AS BIGINT) AS day_absent_ms
  FROM sd GROUP BY 1, 2
)
, m AS (SELECT * FROM store WHERE regexp_full_match(period, '[0-9]{4}-([1-9]|1[0-2])'))
SELECT m.empid, m.period, ds.day_rows, m.workingtime AS stored_working_ms, ds.day_working_ms,
       m.absenttime AS stored_absent_ms, ds.day_absent_ms
FROM m JOIN ds ON ds.empid = m.empid AND ds.period = m.period
WHERE m.workingtime IS DISTINCT FROM ds.day_working_ms OR m.absenttime IS DISTINCT FROM ds.day_absent_ms
"""

CALENDAR_DAYS = _DAYS + """
SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS day FROM sessions
"""

CALENDAR_COLUMNS = _DAYS + """
, cal AS (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS day FROM sessions)
SELECT day, CAST(isodow(day) AS INTEGER) AS iso_weekday, isodow(day) <= 5 AS is_business_day,
       (day - DATE '1970-01-01') * CAST(86400000 AS BIGINT) AS day_start_ms,
       (day - DATE '1970-01-01') * CAST(86400000 AS BIGINT) + 32400000 AS arrive_from_ms,
       (day - DATE '1970-01-01') * CAST(86400000 AS BIGINT) + 39600000 AS arrive_to_ms,
       (day - DATE '1970-01-01') * CAST(86400000 AS BIGINT) + 64800000 AS leave_by_ms,
       strftime(day, '%Y') || '-' || CAST(month(day) AS VARCHAR) AS month_label,
       strftime(day, '%G-W%V') AS week_label
FROM cal
"""

BUSINESS_DAYS = _DAYS + """
SELECT day FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS day FROM sessions)
WHERE isodow(day) <= 5
"""

# Query name -> reference SQL, for the reports whose answer is fully determined.
DAILY_WORKING_TIME = _DAYS + """
SELECT emp_id, work_date, working_ms FROM days
"""

DAILY_ABSENT_TIME = _DAYS + """
SELECT emp_id, work_date, absent_ms FROM days
"""

DAILY_ARRIVAL = _DAYS + """
SELECT emp_id, work_date, arrival_ms, arrival_tod_ms FROM days
"""

ASSIGN_WORK_DATE = _DAYS + """
SELECT emp_id, login_ms, work_date, strftime(work_date, '%Y-%m-%d') AS period FROM sessions
"""

ASSIGN_MONTH = _DAYS + """
SELECT emp_id, work_date, date_trunc('month', work_date)::DATE AS month_start,
       strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR) AS month
FROM days
"""

DEPT_WEEKLY_SUMMARY = _DAYS + """
, roster AS (
  SELECT emp_id, upper(regexp_replace(dept_code, '^\\s+|\\s+$', '', 'g')) AS dept_code FROM staff
)
SELECT r.dept_code, dp.dept_name, date_trunc('week', d.work_date)::DATE AS period_start,
       strftime(date_trunc('week', d.work_date)::DATE, '%G-W%V') AS period,
       count(DISTINCT d.emp_id) AS employees, count(*) AS day_rows,
       CAST(sum(d.working_ms) AS BIGINT) AS total_working_ms, sum(d.working_ms) / count(*) AS avg_working_ms,
       CAST(floor(quantile_cont(d.arrival_tod_ms, 0.5)) AS BIGINT) AS median_arrival_tod_ms
FROM days d JOIN roster r ON r.emp_id = d.emp_id
LEFT JOIN departments dp ON dp.dept_code = r.dept_code
GROUP BY 1, 2, 3, 4
"""

ABSENCE_ALERTS = _DAYS + _AS_OF + """
, h AS (
  SELECT days.* FROM days, as_of
  WHERE days.work_date <= as_of.d AND days.work_date >= as_of.d - 29
)
SELECT emp_id, 30 AS horizon_days, count(*) AS days_present,
       sum(absent_ms) / count(*) AS avg_absent_ms, sum(working_ms) / count(*) AS avg_working_ms,
       CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS expected_arrival_tod_ms
FROM h GROUP BY emp_id HAVING sum(absent_ms) / count(*) > 3600000
"""

MONTHLY_HEADCOUNT_TREND = _DAYS + """
, m AS (SELECT date_trunc('month', work_date)::DATE AS period_start, count(DISTINCT emp_id) AS employees FROM days GROUP BY 1)
SELECT m.period_start, strftime(m.period_start, '%Y') || '-' || CAST(month(m.period_start) AS VARCHAR) AS period,
       m.employees, p.employees AS previous_employees, m.employees - p.employees AS change
FROM m LEFT JOIN m p ON p.period_start = (m.period_start - INTERVAL 1 MONTH)::DATE
"""

ROSTER_ACTIVITY_SPAN = _DAYS + """
, a AS (
  SELECT d.emp_id, min(d.work_date) AS first_work_date, max(d.work_date) AS last_work_date, count(*) AS days_present,
         count(*) FILTER (WHERE d.work_date < s.hired_on OR (s.left_on IS NOT NULL AND d.work_date > s.left_on)) AS days_outside_employment
  FROM days d JOIN staff s ON s.emp_id = d.emp_id GROUP BY d.emp_id
)
SELECT s.emp_id, s.hired_on, s.left_on, a.first_work_date, a.last_work_date,
       CAST(coalesce(a.days_present, 0) AS BIGINT) AS days_present,
       CAST(coalesce(a.days_outside_employment, 0) AS BIGINT) AS days_outside_employment
FROM staff s LEFT JOIN a ON a.emp_id = s.emp_id
"""

DEPT_ABSENCE_TREND = _DAYS + """
, roster AS (
  SELECT emp_id, upper(regexp_replace(dept_code, '^\\s+|\\s+$', '', 'g')) AS dept_code FROM staff
)
, m AS (
  SELECT r.dept_code, date_trunc('month', d.work_date)::DATE AS period_start, count(*) AS day_rows,
         CAST(sum(d.absent_ms) AS BIGINT) AS total_absent_ms, sum(d.absent_ms) / count(*) AS avg_absent_ms
  FROM days d JOIN roster r ON r.emp_id = d.emp_id GROUP BY 1, 2
)
SELECT m.dept_code, dp.dept_name, m.period_start,
       strftime(m.period_start, '%Y') || '-' || CAST(month(m.period_start) AS VARCHAR) AS period,
       m.day_rows, m.total_absent_ms, m.avg_absent_ms, p.avg_absent_ms AS previous_avg_absent_ms,
       m.avg_absent_ms - p.avg_absent_ms AS change_ms
FROM m
LEFT JOIN m p ON p.dept_code IS NOT DISTINCT FROM m.dept_code AND p.period_start = (m.period_start - INTERVAL 1 MONTH)::DATE
LEFT JOIN departments dp ON dp.dept_code = m.dept_code
"""

# The summary store decoded: grain and period start of every day or month label.
_SCANNED = """
scanned AS (
  SELECT empid, period,
         CASE WHEN try_cast(period AS DATE) IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day' ELSE 'month' END AS grain,
         CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(period AS DATE)
              ELSE make_date(CAST(split_part(period, '-', 1) AS INTEGER), CAST(split_part(period, '-', 2) AS INTEGER), 1) END AS period_start,
         workingtime, absenttime, arrivaltime
  FROM store
  WHERE (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period AS DATE) IS NOT NULL)
     OR regexp_full_match(period, '[0-9]{4}-(0?[1-9]|1[0-2])')
)
"""

STORE_COVERAGE = """
WITH store AS (SELECT DISTINCT empid, workingtime, absenttime, arrivaltime, period FROM summary_store),
""" + _SCANNED + """
, d AS (
  SELECT empid, date_trunc('month', period_start)::DATE AS period_start, count(*) AS day_rows
  FROM scanned WHERE grain = 'day' GROUP BY 1, 2
)
, m AS (SELECT empid, period_start, count(*) AS month_rows FROM scanned WHERE grain = 'month' GROUP BY 1, 2)
SELECT coalesce(d.empid, m.empid) AS empid, coalesce(d.period_start, m.period_start) AS period_start,
       strftime(coalesce(d.period_start, m.period_start), '%Y') || '-' || CAST(month(coalesce(d.period_start, m.period_start)) AS VARCHAR) AS period,
       CASE WHEN m.empid IS NULL THEN 'days_without_month' ELSE 'month_without_days' END AS status,
       CAST(coalesce(d.day_rows, 0) AS BIGINT) AS day_rows
FROM d FULL OUTER JOIN m ON d.empid = m.empid AND d.period_start = m.period_start
WHERE d.empid IS NULL OR m.empid IS NULL
"""

TIME_ACCOUNT = _DAYS + """
, workdays AS (SELECT DISTINCT work_date FROM days WHERE isodow(work_date) < 6),
entries AS (
  SELECT emp_no, emp_id, work_date, 30600000 AS owed, 0 AS worked
  FROM staff JOIN workdays ON work_date >= hired_on AND (left_on IS NULL OR work_date <= left_on)
  UNION ALL
  SELECT emp_no, staff.emp_id, work_date, 0, working_ms FROM staff JOIN days ON days.emp_id = staff.emp_id
),
months AS (
  SELECT emp_no, emp_id, CAST(date_trunc('month', work_date) AS DATE) AS period_start,
         CAST(sum(owed) AS BIGINT) AS owed_ms, CAST(sum(worked) AS BIGINT) AS worked_ms
  FROM entries GROUP BY ALL
)
SELECT *, worked_ms - owed_ms AS balance_ms,
       CAST(sum(worked_ms - owed_ms) OVER (PARTITION BY emp_no ORDER BY period_start) AS BIGINT) AS carried_ms
FROM months
"""

EXPECTED_ARRIVAL_BACKTEST = _DAYS + """
, pairs AS (
  SELECT d.emp_id, d.work_date, d.arrival_tod_ms, h.n,
         CAST(floor(median(p.arrival_tod_ms)) AS BIGINT) AS predicted
  FROM days d
  CROSS JOIN (VALUES (30), (60), (90)) h(n)
  JOIN days p ON p.emp_id = d.emp_id AND p.work_date >= d.work_date - h.n AND p.work_date < d.work_date
  GROUP BY ALL
),
judged AS (
  SELECT * FROM pairs WHERE (emp_id, work_date) IN (SELECT (emp_id, work_date) FROM pairs WHERE n = 30)
)
SELECT CAST(date_trunc('month', work_date) AS DATE) AS period_start, CAST(n AS INTEGER) AS horizon_days,
       count(*) AS predictions, avg(abs(arrival_tod_ms - predicted)) AS mean_error_ms,
       CAST(floor(median(abs(arrival_tod_ms - predicted))) AS BIGINT) AS median_error_ms
FROM judged GROUP BY ALL
"""

SITE_OCCUPANCY = _DAYS + """
, sites AS (
  SELECT s.emp_id, d.site FROM staff s
  LEFT JOIN departments d ON d.dept_code = upper(regexp_replace(s.dept_code, '^\\s+|\\s+$', '', 'g'))
),
spans AS (
  SELECT site, work_date, s.emp_id, login_ms,
         least(logout_ms, (work_date - DATE '1970-01-01' + 1) * 86400000) AS logout_ms
  FROM sessions s JOIN sites ON sites.emp_id = s.emp_id WHERE logout_ms > login_ms
),
-- The most are present at some login, so only these moments are looked at.
moments AS (SELECT DISTINCT site, work_date, login_ms AS t FROM spans),
present AS (
  SELECT m.site, m.work_date, t, count(DISTINCT emp_id) AS n
  FROM moments m JOIN spans s ON s.site IS NOT DISTINCT FROM m.site AND s.work_date = m.work_date AND login_ms <= t AND t < logout_ms
  GROUP BY ALL
),
people AS (SELECT site, work_date, count(DISTINCT emp_id) AS employees FROM spans GROUP BY ALL)
SELECT p.site, p.work_date, any_value(employees) AS employees, max(n) AS peak_employees, arg_max(t, (n, -t)) AS peak_start_ms
FROM present p JOIN people e ON e.site IS NOT DISTINCT FROM p.site AND e.work_date = p.work_date
GROUP BY ALL
"""

TRAILING_HEADCOUNT = _DAYS + """
SELECT CAST(d AS DATE) AS work_date, n AS horizon_days, count(DISTINCT emp_id) AS headcount
FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d FROM days)
CROSS JOIN (SELECT unnest([7, 30, 60, 90]) AS n)
LEFT JOIN days ON days.work_date BETWEEN CAST(d AS DATE) - (n - 1) AND CAST(d AS DATE)
GROUP BY ALL
"""

PAYROLL_MONTHS = _DAYS + """
, once AS (
  SELECT emp_id, login_ms, logout_ms, work_date, min(CAST(substr(source_file, 1, 10) AS DATE)) AS delivered
  FROM sessions GROUP BY ALL
), paid AS (
  SELECT *, CAST(date_trunc('month', greatest(delivered, work_date)) AS DATE) AS pay_month,
         date_trunc('month', work_date) = date_trunc('month', greatest(delivered, work_date)) AS current
  FROM once
)
SELECT emp_id, pay_month,
       CAST(coalesce(sum(logout_ms - login_ms) FILTER (current), 0) AS BIGINT) AS current_ms,
       CAST(coalesce(sum(logout_ms - login_ms) FILTER (NOT current), 0) AS BIGINT) AS late_ms,
       count(DISTINCT work_date) FILTER (NOT current) AS late_days
FROM paid GROUP BY emp_id, pay_month
"""

TRAILING_HISTORY = _DAYS + """
SELECT CAST(d AS DATE) AS as_of, emp_id, n AS horizon_days, count(*) AS days_present,
       avg(working_ms) AS avg_working_ms, avg(absent_ms) AS avg_absent_ms
FROM (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY)) AS d FROM days)
CROSS JOIN (SELECT unnest([7, 30, 60, 90]) AS n)
JOIN days ON days.work_date BETWEEN CAST(d AS DATE) - (n - 1) AND CAST(d AS DATE)
WHERE isodow(d) = 7
GROUP BY d, emp_id, n
"""

ATTENDANCE_BOARD = _DAYS + """
, moment AS (SELECT max(work_date) AS d, (max(work_date) - DATE '1970-01-01') * 86400000 + 36000000 AS at_ms FROM sessions),
seen AS (SELECT sessions.*, d, at_ms FROM sessions, moment WHERE login_ms <= at_ms),
inside AS (SELECT emp_id, min(login_ms) AS since_ms FROM seen WHERE logout_ms > at_ms GROUP BY emp_id),
gone AS (SELECT emp_id, max(logout_ms) AS since_ms FROM seen WHERE work_date = d GROUP BY emp_id),
usual AS (
  SELECT emp_id, CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT) AS tod
  FROM days, moment WHERE work_date BETWEEN d - 30 AND d - 1 GROUP BY emp_id
),
due AS (
  SELECT DISTINCT emp_id FROM staff, moment
  WHERE isodow(d) < 6 AND hired_on <= d AND (left_on IS NULL OR left_on >= d)
),
everyone AS (SELECT emp_id FROM inside UNION SELECT emp_id FROM gone UNION SELECT emp_id FROM due)
SELECT emp_id,
       CASE WHEN inside.since_ms IS NOT NULL THEN 'on_site' WHEN gone.since_ms IS NOT NULL THEN 'left'
            WHEN tod IS NULL THEN 'unknown' WHEN tod <= 36000000 THEN 'overdue' ELSE 'expected' END AS status,
       coalesce(inside.since_ms, gone.since_ms) AS since_ms, tod AS usual_arrival_tod_ms
FROM everyone LEFT JOIN inside USING (emp_id) LEFT JOIN gone USING (emp_id) LEFT JOIN usual USING (emp_id)
"""

OFFICE_TIME_REPORT = _DAYS + """
, zones AS (
  SELECT emp_id, CASE max(site) WHEN 'Harbour Office' THEN 'Asia/Kolkata' WHEN 'Riverside' THEN 'America/New_York' END AS zone
  FROM staff JOIN departments ON upper(trim(staff.dept_code)) = upper(trim(departments.dept_code)) GROUP BY emp_id
), clock AS (
  SELECT s.*, coalesce(zone, 'UTC') AS zone, timezone(coalesce(zone, 'UTC'), timezone('UTC', epoch_ms(login_ms))) AS shown
  FROM sessions s LEFT JOIN zones USING (emp_id)
), local_days AS (
  SELECT emp_id, zone, shown::DATE AS d, sum(logout_ms - login_ms) AS working_ms,
         arg_min(epoch_ms(shown) - epoch_ms(shown::DATE::TIMESTAMP), login_ms) AS tod
  FROM clock GROUP BY ALL
)
SELECT emp_id, CAST(n AS INTEGER) AS horizon_days, zone, count(*) AS days_present, avg(working_ms) AS avg_working_ms,
       avg(30600000 - working_ms) AS avg_absent_ms,
       CASE WHEN n >= 30 THEN CAST(floor(quantile_cont(tod, 0.5)) AS BIGINT) END AS expected_arrival_tod_ms
FROM local_days, (SELECT unnest([7, 30, 60, 90]) AS n), (SELECT max(d) AS latest FROM local_days)
WHERE d BETWEEN latest - CAST(n - 1 AS INTEGER) AND latest GROUP BY emp_id, n, zone
"""

REPORTS = {
    "attendance_board": ATTENDANCE_BOARD,
    "office_time_report": OFFICE_TIME_REPORT,
    "trailing_history": TRAILING_HISTORY,
    "trailing_headcount": TRAILING_HEADCOUNT,
    "payroll_months": PAYROLL_MONTHS,
    "local_time_summary": LOCAL_TIME_SUMMARY,
    "site_occupancy": SITE_OCCUPANCY,
    "time_account": TIME_ACCOUNT,
    "expected_arrival_backtest": EXPECTED_ARRIVAL_BACKTEST,
    "session_durations": SESSION_DURATIONS,
    "daily_summary": DAILY_SUMMARY,
    "daily_headcount": DAILY_HEADCOUNT,
    "weekly_summary": WEEKLY_SUMMARY,
    "monthly_summary": MONTHLY_SUMMARY,
    "median_arrival": MEDIAN_ARRIVAL,
    "arrival_history": ARRIVAL_HISTORY,
    "summary_export": SUMMARY_EXPORT,
    "week_over_week_change": WEEK_OVER_WEEK_CHANGE,
    "trailing_avg_working": TRAILING_AVG_WORKING,
    "trailing_avg_absent": TRAILING_AVG_ABSENT,
    "expected_arrival": EXPECTED_ARRIVAL,
    "trailing_employee_report": TRAILING_EMPLOYEE_REPORT,
    "trailing_avg_fixed_divisor": TRAILING_AVG_FIXED_DIVISOR,
    "org_avg_working": ORG_AVG_WORKING,
    "org_avg_absent": ORG_AVG_ABSENT,
    "org_trailing_report": ORG_TRAILING_REPORT,
    "rolling_trailing_averages": ROLLING_TRAILING_AVERAGES,
    "top_working_employees": TOP_WORKING_EMPLOYEES,
    "shift_compliance": SHIFT_COMPLIANCE,
    "punctuality_monthly": PUNCTUALITY_MONTHLY,
    "overtime_days": OVERTIME_DAYS,
    "weekend_work": WEEKEND_WORK,
    "arrival_distribution": ARRIVAL_DISTRIBUTION,
    "org_daily_summary": ORG_DAILY_SUMMARY,
    "org_monthly_summary": ORG_MONTHLY_SUMMARY,
    "dept_monthly_summary": DEPT_MONTHLY_SUMMARY,
    "dept_daily_headcount": DEPT_DAILY_HEADCOUNT,
    "attendance_rate": ATTENDANCE_RATE,
    "no_show_days": NO_SHOW_DAYS,
    "attendance_streaks": ATTENDANCE_STREAKS,
    "unknown_badge_ids": UNKNOWN_BADGE_IDS,
    "session_overlaps": SESSION_OVERLAPS,
    "presence_time": PRESENCE_TIME,
    "session_quality_by_file": SESSION_QUALITY_BY_FILE,
    "late_arrival_lag": LATE_ARRIVAL_LAG,
    "reconcile_day_rows": RECONCILE_DAY_ROWS,
    "stale_month_rows": STALE_MONTH_ROWS,
    "calendar_days": CALENDAR_DAYS,
    "calendar_columns": CALENDAR_COLUMNS,
    "business_days": BUSINESS_DAYS,
    "daily_working_time": DAILY_WORKING_TIME,
    "daily_absent_time": DAILY_ABSENT_TIME,
    "daily_arrival": DAILY_ARRIVAL,
    "assign_work_date": ASSIGN_WORK_DATE,
    "assign_month": ASSIGN_MONTH,
    "dept_weekly_summary": DEPT_WEEKLY_SUMMARY,
    "absence_alerts": ABSENCE_ALERTS,
    "store_coverage": STORE_COVERAGE,
    "monthly_headcount_trend": MONTHLY_HEADCOUNT_TREND,
    "roster_activity_span": ROSTER_ACTIVITY_SPAN,
    "dept_absence_trend": DEPT_ABSENCE_TREND,
}

# Incoming lines, classified: the first reason a line fails, or NULL when accepted.
_LINES = r"""
WITH t AS (
  SELECT source_file, line_no, line, regexp_replace(line, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS txt
  FROM badge_lines
), j AS (
  SELECT *, json_valid(txt) AS ok FROM t
), k AS (
  SELECT *, CASE WHEN ok THEN json_type(txt::JSON) END AS top FROM j
), f AS (
  SELECT *,
    CASE WHEN top = 'OBJECT' THEN json_type(txt::JSON, '$.empId') END AS et,
    CASE WHEN top = 'OBJECT' THEN json_type(txt::JSON, '$.loginTime') END AS lt,
    CASE WHEN top = 'OBJECT' THEN json_type(txt::JSON, '$.logoutTime') END AS ot,
    CASE WHEN top = 'OBJECT' THEN txt::JSON->>'$.empId' END AS emp,
    CASE WHEN top = 'OBJECT' THEN txt::JSON->>'$.loginTime' END AS li,
    CASE WHEN top = 'OBJECT' THEN txt::JSON->>'$.logoutTime' END AS lo
  FROM k
), typed AS (
  SELECT *,
    CASE WHEN lt IN ('BIGINT', 'UBIGINT') OR (lt = 'VARCHAR' AND regexp_full_match(li, '-?[0-9]+')) THEN try_cast(li AS BIGINT) END AS login_ms,
    CASE WHEN ot IN ('BIGINT', 'UBIGINT') OR (ot = 'VARCHAR' AND regexp_full_match(lo, '-?[0-9]+')) THEN try_cast(lo AS BIGINT) END AS logout_ms
  FROM f
), classified AS (
  SELECT source_file, line_no, line,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN top <> 'OBJECT' THEN 'not_object'
         WHEN et IS DISTINCT FROM 'VARCHAR' THEN 'missing_emp'
         WHEN login_ms IS NULL OR logout_ms IS NULL THEN 'bad_time' END AS reason,
    emp, login_ms, logout_ms
  FROM typed
), accepted AS (
  SELECT source_file, line_no, emp AS emp_id, login_ms, logout_ms,
         DATE '1970-01-01' + CAST((login_ms - (((login_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS work_date
  FROM classified WHERE reason IS NULL
), new_days AS (
  SELECT emp_id AS empid, CAST(sum(logout_ms - login_ms) AS BIGINT) AS workingtime,
         CAST(30600000 - sum(logout_ms - login_ms) AS BIGINT) AS absenttime, min(login_ms) AS arrivaltime,
         strftime(work_date, '%Y-%m-%d') AS period, work_date
  FROM accepted GROUP BY emp_id, work_date
), store AS (
  SELECT DISTINCT empid, workingtime, absenttime, arrivaltime, period FROM summary_store
)
"""

SCAN_SESSIONS = _LINES + """
SELECT source_file, line_no, emp_id, login_ms, logout_ms, work_date FROM accepted
"""

REJECT_LINES = _LINES + """
SELECT source_file, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

UPSERT_SUMMARY = _LINES + """
SELECT empid, workingtime, absenttime, arrivaltime, period FROM store
WHERE (empid, period) NOT IN (SELECT (empid, period) FROM new_days)
UNION ALL
SELECT empid, workingtime, absenttime, arrivaltime, period FROM new_days
"""

# Shared tail of the day loads: upsert the chosen day rows, then recompute the month rows
# of the (employee, month) pairs they touch from the updated store's day rows.
_LOAD_TAIL = """
, updated AS (
  SELECT empid, workingtime, absenttime, arrivaltime, period FROM store
  WHERE (empid, period) NOT IN (SELECT (empid, period) FROM chosen)
  UNION ALL
  SELECT empid, workingtime, absenttime, arrivaltime, period FROM chosen
), touched AS (
  SELECT DISTINCT empid, strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR) AS m FROM chosen
), month_rows AS (
  SELECT u.empid, CAST(sum(u.workingtime) AS BIGINT) AS workingtime, CAST(sum(u.absenttime) AS BIGINT) AS absenttime,
         CAST(floor(quantile_cont(u.arrivaltime, 0.5)) AS BIGINT) AS arrivaltime, t.m AS period
  FROM updated u JOIN touched t ON t.empid = u.empid
   AND regexp_full_match(u.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   AND strftime(CAST(u.period AS DATE), '%Y') || '-' || CAST(month(CAST(u.period AS DATE)) AS VARCHAR) = t.m
  GROUP BY u.empid, t.m
)
SELECT * FROM updated WHERE (empid, period) NOT IN (SELECT (empid, period) FROM month_rows)
UNION ALL
SELECT * FROM month_rows
"""

LOAD_DAY = _LINES + """
, chosen AS (SELECT * FROM new_days WHERE work_date = (SELECT max(work_date) FROM accepted))
""" + _LOAD_TAIL

BACKFILL_RANGE = _LINES + """
, chosen AS (SELECT * FROM new_days)
""" + _LOAD_TAIL

SCAN_SUMMARY = """
WITH store AS (SELECT DISTINCT empid, workingtime, absenttime, arrivaltime, period FROM summary_store)
SELECT empid, period,
       CASE WHEN try_cast(period AS DATE) IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day' ELSE 'month' END AS grain,
       CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(period AS DATE)
            ELSE make_date(CAST(split_part(period, '-', 1) AS INTEGER), CAST(split_part(period, '-', 2) AS INTEGER), 1) END AS period_start,
       workingtime, absenttime, arrivaltime
FROM store
WHERE (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period AS DATE) IS NOT NULL)
   OR regexp_full_match(period, '[0-9]{4}-(0?[1-9]|1[0-2])')
"""

REFRESH_MONTHS = """
WITH store AS (SELECT DISTINCT empid, workingtime, absenttime, arrivaltime, period FROM summary_store)
, days AS (
  SELECT *, CAST(period AS DATE) AS d FROM store
  WHERE regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period AS DATE) IS NOT NULL
)
, month_rows AS (
  SELECT empid, CAST(sum(workingtime) AS BIGINT) AS workingtime, CAST(sum(absenttime) AS BIGINT) AS absenttime,
         CAST(floor(quantile_cont(arrivaltime, 0.5)) AS BIGINT) AS arrivaltime,
         strftime(d, '%Y') || '-' || CAST(month(d) AS VARCHAR) AS period
  FROM days GROUP BY empid, strftime(d, '%Y') || '-' || CAST(month(d) AS VARCHAR)
)
SELECT * FROM store WHERE (empid, period) NOT IN (SELECT (empid, period) FROM month_rows)
UNION ALL
SELECT * FROM month_rows
"""

REBUILD_SUMMARY = _DAYS + """
SELECT emp_id, 'day' AS grain, work_date AS period_start, period, working_ms, absent_ms, arrival_ms, arrival_tod_ms,
       CAST(1 AS BIGINT) AS days_present
FROM days
UNION ALL
SELECT emp_id, 'week', date_trunc('week', work_date)::DATE, strftime(date_trunc('week', work_date)::DATE, '%G-W%V'),
       CAST(sum(working_ms) AS BIGINT), CAST(sum(absent_ms) AS BIGINT),
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT), CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT), count(*)
FROM days GROUP BY 1, 2, 3, 4
UNION ALL
SELECT emp_id, 'month', date_trunc('month', work_date)::DATE,
       strftime(work_date, '%Y') || '-' || CAST(month(work_date) AS VARCHAR),
       CAST(sum(working_ms) AS BIGINT), CAST(sum(absent_ms) AS BIGINT),
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT), CAST(floor(quantile_cont(arrival_tod_ms, 0.5)) AS BIGINT), count(*)
FROM days GROUP BY 1, 2, 3, 4
"""

# The steps of a day load, with every accepted incoming line as the batch.
_STEPS = _LINES + ", " + _SCANNED

DROP_MALFORMED = _LINES + """
SELECT source_file, line_no, line FROM classified WHERE reason IS NULL
"""

FILTER_GRAIN = _STEPS + """
SELECT empid, period, grain, period_start, workingtime, absenttime, arrivaltime FROM scanned WHERE grain = 'day'
"""

FILTER_PERIOD = _STEPS + """
SELECT empid, period, grain, period_start, workingtime, absenttime, arrivaltime FROM scanned
WHERE grain = 'month' AND period_start = (SELECT date_trunc('month', max(work_date))::DATE FROM accepted)
"""

LOOKUP_SUMMARIES = _STEPS + """
SELECT empid, period, grain, period_start, workingtime, absenttime, arrivaltime FROM scanned
WHERE empid IN (SELECT empid FROM new_days)
"""

JOIN_DAY_TO_MONTH = _STEPS + """
SELECT n.empid, n.period, n.workingtime, n.absenttime, n.arrivaltime,
       m.period AS month_period, m.workingtime AS month_workingtime, m.absenttime AS month_absenttime,
       m.arrivaltime AS month_arrivaltime
FROM new_days n LEFT JOIN scanned m
  ON m.grain = 'month' AND m.empid = n.empid AND m.period_start = date_trunc('month', n.work_date)::DATE
"""

MONTH_SEED = _STEPS + """
SELECT n.empid, CAST(sum(n.workingtime) AS BIGINT) AS workingtime, CAST(sum(n.absenttime) AS BIGINT) AS absenttime,
       CAST(floor(quantile_cont(n.arrivaltime, 0.5)) AS BIGINT) AS arrivaltime,
       strftime(n.work_date, '%Y') || '-' || CAST(month(n.work_date) AS VARCHAR) AS period
FROM new_days n
WHERE NOT EXISTS (
  SELECT 1 FROM scanned m
  WHERE m.grain = 'month' AND m.empid = n.empid AND m.period_start = date_trunc('month', n.work_date)::DATE
)
GROUP BY n.empid, strftime(n.work_date, '%Y') || '-' || CAST(month(n.work_date) AS VARCHAR)
"""

ATTACH_MEDIAN_ARRIVAL = _STEPS + """
, history AS (
  SELECT empid, arrivaltime FROM scanned s
  WHERE grain = 'day' AND NOT EXISTS (SELECT 1 FROM new_days n WHERE n.empid = s.empid AND n.work_date = s.period_start)
  UNION ALL
  SELECT empid, arrivaltime FROM new_days
)
, med AS (
  SELECT empid, count(*) AS history_days, CAST(floor(quantile_cont(arrivaltime, 0.5)) AS BIGINT) AS median_arrival
  FROM history GROUP BY empid
)
SELECT n.empid, n.period, n.arrivaltime, med.history_days, med.median_arrival
FROM new_days n LEFT JOIN med ON med.empid = n.empid
"""

PERIOD_EXISTS = _STEPS + """
, labels AS (
  SELECT DISTINCT 'day' AS grain, work_date AS period_start FROM new_days
  UNION
  SELECT DISTINCT 'month', date_trunc('month', work_date)::DATE FROM new_days
)
, counts AS (SELECT grain, period_start, count(*) AS stored_rows FROM scanned GROUP BY 1, 2)
SELECT l.grain, l.period_start,
       CASE WHEN l.grain = 'day' THEN strftime(l.period_start, '%Y-%m-%d')
            ELSE strftime(l.period_start, '%Y') || '-' || CAST(month(l.period_start) AS VARCHAR) END AS period,
       coalesce(c.stored_rows, 0) > 0 AS loaded, CAST(coalesce(c.stored_rows, 0) AS BIGINT) AS stored_rows
FROM labels l LEFT JOIN counts c ON c.grain = l.grain AND c.period_start = l.period_start
"""

LATE_LINE_BACKLOG = _STEPS + """
, pairs AS (SELECT source_file, emp_id, work_date, count(*) AS lines FROM accepted GROUP BY 1, 2, 3)
, sd AS (SELECT empid, period_start FROM scanned WHERE grain = 'day')
SELECT p.source_file, CAST(sum(p.lines) AS BIGINT) AS accepted_lines,
       CAST(coalesce(sum(p.lines) FILTER (WHERE sd.empid IS NOT NULL), 0) AS BIGINT) AS lines_on_stored_days,
       count(*) FILTER (WHERE sd.empid IS NOT NULL) AS stored_days_changed,
       count(*) FILTER (WHERE sd.empid IS NULL) AS new_days
FROM pairs p LEFT JOIN sd ON sd.empid = p.emp_id AND sd.period_start = p.work_date
GROUP BY p.source_file
"""

# Query name -> reference SQL for the jobs over incoming lines and the summary store.
STORE_JOBS = {
    "scan_sessions": SCAN_SESSIONS,
    "reject_lines": REJECT_LINES,
    "scan_summary": SCAN_SUMMARY,
    "upsert_summary": UPSERT_SUMMARY,
    "load_day": LOAD_DAY,
    "backfill_range": BACKFILL_RANGE,
    "resume_backfill": BACKFILL_RANGE,
    "refresh_months": REFRESH_MONTHS,
    "rebuild_summary": REBUILD_SUMMARY,
    "drop_malformed": DROP_MALFORMED,
    "filter_grain": FILTER_GRAIN,
    "filter_period": FILTER_PERIOD,
    "lookup_summaries": LOOKUP_SUMMARIES,
    "join_day_to_month": JOIN_DAY_TO_MONTH,
    "month_seed": MONTH_SEED,
    "attach_median_arrival": ATTACH_MEDIAN_ARRIVAL,
    "period_exists": PERIOD_EXISTS,
    "late_line_backlog": LATE_LINE_BACKLOG,
}

EXPORT_SESSION_FILES = _DAYS + """
SELECT emp_id, CAST(login_ms AS VARCHAR) AS login_time, CAST(logout_ms AS VARCHAR) AS logout_time, work_date FROM sessions
"""

APPEND_MISSING_DAYS = _LINES + """
, stored AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 10) AS DATE) AS d FROM badge_sessions
  WHERE regexp_full_match(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}_eventsData\\.json')
    AND try_cast(substr(source_file, 1, 10) AS DATE) IS NOT NULL
)
SELECT emp_id, login_ms, logout_ms, work_date FROM accepted WHERE work_date NOT IN (SELECT d FROM stored)
"""

INGEST_BADGE_FILES = _LINES + """
SELECT c.source_file, count(*) AS lines, count(*) FILTER (WHERE c.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE c.reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE c.reason IS NULL AND
         DATE '1970-01-01' + CAST((c.login_ms - (((c.login_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER)
         < try_cast(substr(c.source_file, 1, 10) AS DATE)) AS late_sessions,
       count(DISTINCT c.emp) FILTER (WHERE c.reason IS NULL) AS employees
FROM classified c GROUP BY c.source_file
"""

SYNTHETIC_ROSTER = _DAYS + """
, n AS (SELECT count(*) AS n FROM staff)
, cal AS (SELECT unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date FROM sessions)
SELECT 'emp_' || CAST(31800 + i AS VARCHAR) AS emp_id, cal.work_date
FROM n, range(1, n.n + 1) r(i), cal
"""

# Query name -> reference SQL for the file-writing jobs with a fixed answer.
FILE_JOBS = {
    "export_session_files": EXPORT_SESSION_FILES,
    "append_missing_days": APPEND_MISSING_DAYS,
    "ingest_badge_files": INGEST_BADGE_FILES,
    "synthetic_roster": SYNTHETIC_ROSTER,
}

# An id without surrounding white space, A-Z lower-cased.
_BADGE_KEY = (
    "translate(regexp_replace({}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g'), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

CLEAN_SESSIONS = _DAYS + f"""
, roster AS (SELECT emp_id AS roster_id, {_BADGE_KEY.format("emp_id")} AS k FROM staff WHERE emp_id IS NOT NULL)
, matched AS (
  SELECT s.*, coalesce(
      (SELECT min(r.roster_id) FROM roster r WHERE r.roster_id = s.emp_id),
      (SELECT min(r.roster_id) FROM roster r WHERE r.k = {_BADGE_KEY.format("s.emp_id")})) AS roster_id
  FROM sessions s WHERE logout_ms >= login_ms
)
SELECT roster_id AS emp_id, login_ms, logout_ms, work_date, count(*) AS copies, min(source_file) AS first_file
FROM matched WHERE roster_id IS NOT NULL GROUP BY roster_id, login_ms, logout_ms, work_date
"""

ERASE_FORMER_EMPLOYEES = _DAYS + f"""
, people AS (
  SELECT emp_no, emp_id, left_on, {_BADGE_KEY.format("emp_id")} AS k,
         coalesce(left_on < (SELECT max(work_date) FROM sessions) - 90, false) AS due
  FROM staff
)
SELECT emp_no, emp_id, left_on,
       (SELECT count(*) FROM badge_sessions b WHERE {_BADGE_KEY.format("b.emp_id")} = p.k
          AND p.k NOT IN (SELECT k FROM people WHERE NOT due AND k IS NOT NULL)) AS sessions_erased,
       (SELECT count(*) FROM summary_store s WHERE {_BADGE_KEY.format("s.empid")} = p.k
          AND p.k NOT IN (SELECT k FROM people WHERE NOT due AND k IS NOT NULL)) AS summaries_erased
FROM people p WHERE due
"""

MERGE_INCOMING_FILES = _LINES + """
, fresh AS (
  SELECT emp_id, login_ms, logout_ms, work_date FROM accepted
  WHERE source_file NOT IN (SELECT source_file FROM badge_sessions)
), archived AS (
  SELECT emp_id, try_cast(login_time AS BIGINT) AS login_ms, try_cast(logout_time AS BIGINT) AS logout_ms
  FROM badge_sessions
  WHERE emp_id IS NOT NULL AND regexp_full_match(login_time, '-?[0-9]+') AND regexp_full_match(logout_time, '-?[0-9]+')
), every_day AS (
  SELECT emp_id, work_date, sum(logout_ms - login_ms) AS working_ms, min(login_ms) AS arrival_ms
  FROM (
    SELECT *, DATE '1970-01-01' + CAST((login_ms - (((login_ms % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS work_date
    FROM archived WHERE login_ms IS NOT NULL AND logout_ms IS NOT NULL
    UNION ALL SELECT * FROM fresh
  ) GROUP BY emp_id, work_date
), grains AS (SELECT unnest(['day', 'week', 'month']) AS grain)
SELECT emp_id, grain, date_trunc(grain, work_date)::DATE AS period_start,
       CAST(sum(working_ms) AS BIGINT) AS working_ms, CAST(sum(30600000 - working_ms) AS BIGINT) AS absent_ms,
       CAST(floor(quantile_cont(arrival_ms, 0.5)) AS BIGINT) AS arrival_ms,
       CAST(floor(quantile_cont(((arrival_ms % 86400000) + 86400000) % 86400000, 0.5)) AS BIGINT) AS arrival_tod_ms,
       count(*) AS days_present
FROM every_day, grains
GROUP BY 1, 2, 3
HAVING (emp_id, grain, period_start) IN (
  SELECT (emp_id, g.grain, date_trunc(g.grain, work_date)::DATE) FROM fresh, grains g)
"""

# Query name -> reference SQL for the jobs that clean, extend or cut down the archive.
ARCHIVE_JOBS = {
    "clean_sessions": CLEAN_SESSIONS,
    "erase_former_employees": ERASE_FORMER_EMPLOYEES,
    "merge_incoming_files": MERGE_INCOMING_FILES,
}
