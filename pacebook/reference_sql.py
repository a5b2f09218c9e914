"""Reference SQL for DuckDB stating what the jobs compute, used by the tests as an
independent check. Each constant is one query over the raw tables, registered as views
named runner_results, race_calendar and qualifying_standards.

The same curation (staging, cleaning, both joins and the judging rule) is written once as
a chain of common table expressions and each query adds its final SELECT to it.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    """Trim surrounding white space; empty text becomes NULL."""
    return rf"NULLIF(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '')"


def _int(c: str) -> str:
    """Lenient int: sign, digits and an optional fraction, truncated; else NULL."""
    t = _trim(c)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)') "
            rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || '0' || "
            rf"regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) END)")


_DATE_RE = r"^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([ T].*)?)?)?$"


def _date(c: str) -> str:
    """Lenient date: 'YYYY-M-D' (plus a time), 'YYYY-MM' or 'YYYY'; else NULL."""
    t = _trim(c)

    def part(i: int) -> str:
        p = f"regexp_extract({t}, '{_DATE_RE}', {i})"
        return f"lpad(CASE WHEN {p} = '' THEN '1' ELSE {p} END, 2, '0')"

    return (f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') THEN TRY_CAST("
            f"regexp_extract({t}, '{_DATE_RE}', 1) || '-' || {part(3)} || '-' || {part(5)} "
            f"AS DATE) END)")


def _lower_pct(value: str, share_num: int, share_den: int, source: str, keys: str = "") -> str:
    """Exact lower percentile per group: the least value whose cumulative count reaches
    the share (integer arithmetic)."""
    part = f"PARTITION BY {keys} " if keys else ""
    sel_keys = f"{keys}, " if keys else ""
    return (f"(SELECT {sel_keys}min(v) FILTER (WHERE cum * {share_den} >= n * {share_num}) AS p "
            f"FROM (SELECT {sel_keys}{value} AS v, "
            f"count(*) OVER ({part}ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, "
            f"count(*) OVER ({'PARTITION BY ' + keys if keys else ''}) AS n FROM {source} "
            f"WHERE {value} IS NOT NULL) t {'GROUP BY ' + keys if keys else ''})")


_RESULT_TEXT = ("year", "race", "country", "gender", "age", "age_group", "finish")
_RACE_TEXT = ("year", "race", "race_date", "finishers", "city", "state")

CURATION_PRELUDE = f"""
WITH staged_results AS (
  SELECT result_id, athlete_id, {', '.join(f'{_trim(c)} AS {c}' for c in _RESULT_TEXT)}
  FROM runner_results),
staged_races AS (
  SELECT race_id, {', '.join(f'{_trim(c)} AS {c}' for c in _RACE_TEXT)} FROM race_calendar),
staged_standards AS (
  SELECT {_trim('gender')} AS gender, {_trim('age_group')} AS age_group,
         {_trim('limit_2020')} AS limit_2020, {_trim('limit_2026')} AS limit_2026
  FROM qualifying_standards),
distinct_results AS (SELECT DISTINCT * FROM staged_results),
parsed AS (
  SELECT result_id, athlete_id, {_int('year')} AS year, race, gender, {_int('age')} AS age,
         age_group, {_int('finish')} AS finish
  FROM distinct_results WHERE age_group IS NOT NULL),
quartiles AS (
  SELECT (SELECT p FROM {_lower_pct('finish', 1, 4, 'parsed')}) AS q1,
         (SELECT p FROM {_lower_pct('finish', 3, 4, 'parsed')}) AS q3,
         (SELECT count(finish) FROM parsed) AS values_used),
fences AS (
  SELECT q1, q3, q3 - q1 AS iqr, CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS lower_fence,
         CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS upper_fence, values_used
  FROM quartiles WHERE values_used > 0),
clean_results AS (
  SELECT p.* FROM parsed p, fences f
  WHERE p.finish > f.lower_fence AND p.finish < f.upper_fence AND p.finish >= 7180
    AND p.gender IN ('M', 'F', 'X')),
distinct_races AS (SELECT DISTINCT * FROM staged_races),
repaired_races AS (
  SELECT race_id, year, race, race_date, finishers,
         CASE WHEN race = 'Tokyo Marathon' THEN 'Tokyo' ELSE city END AS city,
         coalesce(state, 'OCONUS') AS state
  FROM distinct_races),
clean_races AS (
  SELECT race_id, {_int('year')} AS year, race, race_date, finishers, city, state
  FROM repaired_races),
clean_standards AS (
  SELECT gender, age_group, {_int('limit_2020')} AS limit_2020, {_int('limit_2026')} AS limit_2026
  FROM (SELECT DISTINCT * FROM staged_standards)),
race_results AS (
  SELECT r.result_id, r.athlete_id, r.year, r.race, r.gender, r.age, r.age_group, r.finish,
         c.race_date, c.city, c.state
  FROM clean_results r LEFT JOIN clean_races c ON r.race = c.race AND r.year = c.year),
dated AS (
  SELECT result_id, athlete_id, year, race, gender, age, age_group, finish,
         {_date('race_date')} AS race_date, city, state
  FROM race_results),
judged AS (
  SELECT d.*, d.race_date >= DATE '2024-09-01' AS new_standard, s.limit_2020, s.limit_2026
  FROM dated d LEFT JOIN clean_standards s ON d.age_group = s.age_group AND d.gender = s.gender),
qualified_results AS (
  SELECT result_id, athlete_id, year, race, gender, age, age_group, finish, race_date, city,
         state, new_standard,
         coalesce(finish < CASE WHEN new_standard THEN limit_2026
                                WHEN NOT new_standard THEN limit_2020 END, false) AS qualified
  FROM judged),
cells AS (
  SELECT year, new_standard, age_group, gender, race, CAST(count(*) AS BIGINT) AS total_runners,
         CAST(count(*) FILTER (WHERE qualified) AS BIGINT) AS qualified_runners
  FROM qualified_results GROUP BY year, new_standard, age_group, gender, race),
margins AS (
  SELECT result_id, year, race, gender, age_group, new_standard, finish,
         CASE WHEN new_standard THEN limit_2026 ELSE limit_2020 END AS limit_seconds
  FROM judged
  WHERE new_standard IS NOT NULL
    AND (CASE WHEN new_standard THEN limit_2026 ELSE limit_2020 END) IS NOT NULL)
"""


def _q(body: str, extra_ctes: str = "") -> str:
    """The curation prelude, optional further CTEs, then the final SELECT."""
    return CURATION_PRELUDE + (f", {extra_ctes}\n" if extra_ctes else "") + body


def _counts(keys: str, source: str = "cells") -> str:
    return (f"SELECT {keys}, CAST(sum(total_runners) AS BIGINT) AS total_runners, "
            f"CAST(sum(qualified_runners) AS BIGINT) AS qualified_runners FROM {source} GROUP BY {keys}")


INGESTED_RESULTS = _q("SELECT * FROM staged_results")
INGESTED_RACES = _q("SELECT * FROM staged_races")
INGESTED_STANDARDS = _q("SELECT * FROM staged_standards")
CLEANED_RESULTS = _q("SELECT * FROM clean_results")
CLEANED_RACES = _q("SELECT * FROM clean_races")
CLEANED_STANDARDS = _q("SELECT * FROM clean_standards")
RESULTS_WITH_RACES = _q("SELECT * FROM race_results")
JUDGED_RESULTS = _q("SELECT * FROM qualified_results")
PARSED_RESULT_NUMBERS = _q(
    f"SELECT result_id, {_int('year')} AS year, {_int('age')} AS age, {_int('finish')} AS finish "
    "FROM runner_results")
PARSED_RACE_DATES = _q(
    f"SELECT race_id, race, year, {_trim('race_date')} AS race_date_text, "
    f"{_date('race_date')} AS race_date FROM race_calendar")
FINISH_FENCES = _q("SELECT * FROM fences")
FINISH_OUTLIERS = _q("""
SELECT CAST(count(*) FILTER (WHERE p.finish < f.lower_fence) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE p.finish > f.upper_fence) AS BIGINT) AS above,
       CAST(count(*) FILTER (WHERE p.finish = f.lower_fence OR p.finish = f.upper_fence) AS BIGINT) AS on_fence,
       CAST(count(*) FILTER (WHERE p.finish IS NULL) AS BIGINT) AS null_finish
FROM parsed p LEFT JOIN fences f ON true""")
CELLS = _q("SELECT * FROM cells")
COUNTS_BY_YEAR = _q(_counts("year, new_standard"))
COUNTS_BY_AGE_GENDER = _q(_counts("gender, age_group"))
COUNTS_BY_RACE = _q(_counts("race"))
RATES_BY_EDITION = _q(
    "SELECT *, qualified_runners / total_runners AS rate FROM (" + _counts("race, year") + ")")
RATES_BY_ERA_AGE_GENDER = _q(
    "SELECT *, qualified_runners / total_runners AS rate FROM ("
    + _counts("gender, age_group, new_standard") + ")")
MEAN_SIZEABLE_CELL_RATES = _q("""
SELECT race, gender, age_group, avg(qualified_runners / total_runners) AS mean_rate,
       CAST(count(*) AS BIGINT) AS cells
FROM cells WHERE total_runners >= 100 GROUP BY race, gender, age_group""")
GRID_DOMAINS = _q("""
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'race' AS domain, race AS value FROM cells WHERE total_runners >= 100
      UNION SELECT DISTINCT 'gender', gender FROM cells WHERE total_runners >= 100
      UNION SELECT DISTINCT 'age_group', age_group FROM cells WHERE total_runners >= 100) d""")
YEAR_REPORT = _q("""
SELECT CAST(year AS VARCHAR) AS year,
       CASE WHEN new_standard THEN '2026 BQ Standard' ELSE '2020 BQ Standard' END AS standard,
       qualified_runners
FROM (""" + _counts("year, new_standard") + ")")
AGE_GENDER_REPORT = _q("""
SELECT CAST(r.rank AS INTEGER) AS age_rank, a.age_group,
       CAST(coalesce(sum(qualified_runners) FILTER (WHERE gender = 'M'), 0) AS BIGINT) AS M,
       CAST(coalesce(sum(qualified_runners) FILTER (WHERE gender = 'F'), 0) AS BIGINT) AS F,
       CAST(coalesce(sum(qualified_runners) FILTER (WHERE gender = 'X'), 0) AS BIGINT) AS X
FROM cells a JOIN (SELECT * FROM (VALUES ('Under 20', 1), ('20-24', 2), ('25-29', 3),
    ('30-34', 4), ('35-39', 5), ('40-44', 6), ('45-49', 7), ('50-54', 8), ('55-59', 9),
    ('60-64', 10), ('65-69', 11), ('70-74', 12), ('75-79', 13), ('80 and Over', 14)) v(band, rank)) r
  ON a.age_group = r.band
GROUP BY r.rank, a.age_group""")
LARGE_RACE_REPORT = _q("""
SELECT race, total_runners, qualified_runners, qualified_runners / total_runners AS qualification_rate
FROM (""" + _counts("race") + """) t
WHERE total_runners > 10000 AND race IS DISTINCT FROM 'Boston Marathon'""")
RATE_GRID_REPORT = _q("""
SELECT g.race, g.gender, g.age_group, coalesce(m.mean_rate, 0.0) AS mean_rate
FROM (SELECT * FROM (SELECT DISTINCT race FROM cells WHERE total_runners >= 100)
      CROSS JOIN (SELECT DISTINCT gender FROM cells WHERE total_runners >= 100)
      CROSS JOIN (SELECT DISTINCT age_group FROM cells WHERE total_runners >= 100)) g
LEFT JOIN (SELECT race, gender, age_group, avg(qualified_runners / total_runners) AS mean_rate
           FROM cells WHERE total_runners >= 100 GROUP BY race, gender, age_group) m
  ON g.race = m.race AND g.gender = m.gender AND g.age_group = m.age_group""")
ROLLUP_OF_COUNTS = _q("""
SELECT 'year_era' AS grouping_set, year, new_standard, NULL::VARCHAR AS age_group, NULL::VARCHAR AS gender,
       NULL::VARCHAR AS race, CAST(sum(total_runners) AS BIGINT) AS total_runners,
       CAST(sum(qualified_runners) AS BIGINT) AS qualified_runners FROM cells GROUP BY year, new_standard
UNION ALL SELECT 'age_gender', NULL, NULL, age_group, gender, NULL, CAST(sum(total_runners) AS BIGINT),
       CAST(sum(qualified_runners) AS BIGINT) FROM cells GROUP BY gender, age_group
UNION ALL SELECT 'race', NULL, NULL, NULL, NULL, race, CAST(sum(total_runners) AS BIGINT),
       CAST(sum(qualified_runners) AS BIGINT) FROM cells GROUP BY race
UNION ALL SELECT 'cell', year, new_standard, age_group, gender, race, total_runners, qualified_runners FROM cells
UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, NULL, CAST(sum(total_runners) AS BIGINT),
       CAST(sum(qualified_runners) AS BIGINT) FROM cells""")
NULL_COUNTS = _q("""
SELECT 'results' AS table_name, 'after_distinct' AS stage, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in
    ("result_id", "athlete_id") + _RESULT_TEXT) + """ FROM distinct_results)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'races', 'before_repair', column_name, CAST(null_count AS BIGINT)
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ("race_id",) + _RACE_TEXT) + """ FROM distinct_races)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'races', 'after_repair', column_name, CAST(null_count AS BIGINT)
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ("race_id",) + _RACE_TEXT) + """ FROM repaired_races)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL SELECT 'standards', 'after_distinct', column_name, CAST(null_count AS BIGINT)
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in
    ("gender", "age_group", "limit_2020", "limit_2026")) + """ FROM (SELECT DISTINCT * FROM staged_standards))
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)""")
STEP_COUNTS = _q("""
SELECT table_name, step, CAST(step_order AS INTEGER) AS step_order, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'results' AS table_name, 'staged' AS step, 1 AS step_order, (SELECT count(*) FROM staged_results) AS row_count
  UNION ALL SELECT 'results', 'distinct', 2, (SELECT count(*) FROM distinct_results)
  UNION ALL SELECT 'results', 'with_age_group', 3, (SELECT count(*) FROM parsed)
  UNION ALL SELECT 'results', 'inside_fences', 4, (SELECT count(*) FROM parsed p, fences f
                                                   WHERE p.finish > f.lower_fence AND p.finish < f.upper_fence)
  UNION ALL SELECT 'results', 'at_or_above_floor', 5, (SELECT count(*) FROM parsed p, fences f
       WHERE p.finish > f.lower_fence AND p.finish < f.upper_fence AND p.finish >= 7180)
  UNION ALL SELECT 'results', 'valid_gender', 6, (SELECT count(*) FROM clean_results)
  UNION ALL SELECT 'results', 'qualified', 7, (SELECT count(*) FROM qualified_results WHERE qualified)
  UNION ALL SELECT 'races', 'staged', 1, (SELECT count(*) FROM staged_races)
  UNION ALL SELECT 'races', 'distinct', 2, (SELECT count(*) FROM distinct_races)
  UNION ALL SELECT 'standards', 'staged', 1, (SELECT count(*) FROM staged_standards)
  UNION ALL SELECT 'standards', 'distinct', 2, (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_standards))) t""")
QUARANTINED_RESULTS = _q("""
SELECT result_id, athlete_id, year, race, country, gender, age, age_group, finish, reason FROM (
  SELECT s.*, CASE
      WHEN row_number() OVER (PARTITION BY s.result_id, s.athlete_id, s.year, s.race, s.country,
                              s.gender, s.age, s.age_group, s.finish) > 1 THEN 'duplicate'
      WHEN s.age_group IS NULL THEN 'no_age_group'
      WHEN """ + _int("s.finish") + """ IS NULL THEN 'unparsable_finish'
      WHEN f.lower_fence IS NULL OR NOT (""" + _int("s.finish") + """ > f.lower_fence
           AND """ + _int("s.finish") + """ < f.upper_fence) THEN 'outside_fences'
      WHEN """ + _int("s.finish") + """ < 7180 THEN 'below_floor'
      WHEN s.gender IS NULL OR s.gender NOT IN ('M', 'F', 'X') THEN 'invalid_gender' END AS reason
  FROM staged_results s LEFT JOIN fences f ON true) t
WHERE reason IS NOT NULL""")
CAST_FAILURES = _q("""
SELECT 'runner_results' AS table_name, 'year' AS column_name,
       CAST(count(*) FILTER (WHERE """ + _trim("year") + """ IS NOT NULL) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE """ + _trim("year") + " IS NOT NULL AND " + _int("year") + """ IS NULL) AS BIGINT) AS unparsable
FROM runner_results
UNION ALL SELECT 'runner_results', 'age', count(*) FILTER (WHERE """ + _trim("age") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("age") + " IS NOT NULL AND " + _int("age") + """ IS NULL) FROM runner_results
UNION ALL SELECT 'runner_results', 'finish', count(*) FILTER (WHERE """ + _trim("finish") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("finish") + " IS NOT NULL AND " + _int("finish") + """ IS NULL) FROM runner_results
UNION ALL SELECT 'race_calendar', 'year', count(*) FILTER (WHERE """ + _trim("year") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("year") + " IS NOT NULL AND " + _int("year") + """ IS NULL) FROM race_calendar
UNION ALL SELECT 'race_calendar', 'race_date', count(*) FILTER (WHERE """ + _trim("race_date") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("race_date") + " IS NOT NULL AND " + _date("race_date") + """ IS NULL) FROM race_calendar
UNION ALL SELECT 'race_calendar', 'finishers', count(*) FILTER (WHERE """ + _trim("finishers") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("finishers") + " IS NOT NULL AND " + _int("finishers") + """ IS NULL) FROM race_calendar
UNION ALL SELECT 'qualifying_standards', 'limit_2020', count(*) FILTER (WHERE """ + _trim("limit_2020") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("limit_2020") + " IS NOT NULL AND " + _int("limit_2020") + """ IS NULL) FROM qualifying_standards
UNION ALL SELECT 'qualifying_standards', 'limit_2026', count(*) FILTER (WHERE """ + _trim("limit_2026") + """ IS NOT NULL),
       count(*) FILTER (WHERE """ + _trim("limit_2026") + " IS NOT NULL AND " + _int("limit_2026") + """ IS NULL) FROM qualifying_standards""")
DUPLICATED_RESULT_IDS = _q("""
SELECT result_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (result_id, athlete_id, year, race, name, country, zip, city, state, gender, age,
                            age_group, finish, overall_place, gender_place, source_file, ingested_at)) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM runner_results GROUP BY result_id HAVING count(*) >= 2""")
CALENDAR_KEY_CONFLICTS = _q("""
SELECT c.race, c.year, c.calendar_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS clean_results
FROM (SELECT race, year, CAST(count(*) AS BIGINT) AS calendar_rows FROM clean_races GROUP BY race, year
      HAVING count(*) >= 2) c
LEFT JOIN (SELECT race, year, count(*) AS n FROM clean_results GROUP BY race, year) r
  ON c.race = r.race AND c.year = r.year""")
UNMATCHED_RESULTS = _q("""
SELECT reason, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'no_race_edition' AS reason, count(*) FILTER (WHERE state IS NULL) AS row_count, 1 AS o FROM judged
  UNION ALL SELECT 'bad_race_date', count(*) FILTER (WHERE state IS NOT NULL AND race_date IS NULL), 2 FROM judged
  UNION ALL SELECT 'no_standard', count(*) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM clean_standards s WHERE s.gender = j.gender AND s.age_group = j.age_group)), 3 FROM judged j
  UNION ALL SELECT 'null_limit', count(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM clean_standards s WHERE s.gender = j.gender AND s.age_group = j.age_group)
      AND new_standard IS NOT NULL
      AND (CASE WHEN new_standard THEN limit_2026 ELSE limit_2020 END) IS NULL), 4 FROM judged j) t""")
STANDARDS_GAPS = _q("""
SELECT p.gender, p.age_group, x.problem, CAST(p.results AS BIGINT) AS results
FROM (SELECT gender, age_group, count(*) AS results FROM clean_results GROUP BY gender, age_group) p
JOIN (SELECT DISTINCT r.gender, r.age_group, 'missing' AS problem FROM clean_results r
      WHERE NOT EXISTS (SELECT 1 FROM clean_standards s WHERE s.gender = r.gender AND s.age_group = r.age_group)
      UNION SELECT gender, age_group, 'null_limit_2020' FROM clean_standards WHERE limit_2020 IS NULL
      UNION SELECT gender, age_group, 'null_limit_2026' FROM clean_standards WHERE limit_2026 IS NULL) x
  ON p.gender = x.gender AND p.age_group = x.age_group""")
BAND_MISMATCHES = _q("""
SELECT age_group, implied_group, CAST(count(*) AS BIGINT) AS results FROM (
  SELECT age_group, CASE WHEN age < 20 THEN 'Under 20' WHEN age >= 80 THEN '80 and Over'
      ELSE CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 4 AS VARCHAR) END AS implied_group
  FROM clean_results WHERE age IS NOT NULL) t
WHERE age_group IS DISTINCT FROM implied_group GROUP BY age_group, implied_group""")
FINISHER_RECONCILIATION = _q("""
SELECT c.race_id, c.race, c.year, """ + _int("c.finishers") + """ AS published,
       CAST(coalesce(r.n, 0) AS BIGINT) AS counted,
       CAST(""" + _int("c.finishers") + """ AS BIGINT) - CAST(coalesce(r.n, 0) AS BIGINT) AS gap
FROM clean_races c LEFT JOIN (SELECT race, year, count(*) AS n FROM clean_results GROUP BY race, year) r
  ON c.race = r.race AND c.year = r.year""")
LATE_ARRIVALS = _q("""
SELECT r.race, r.year, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', e.race_date, CAST(r.ingested_at AS DATE)) > 30) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', e.race_date, CAST(r.ingested_at AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT """ + _trim("race") + " AS race, " + _int("year") + """ AS year, ingested_at FROM runner_results) r
JOIN (SELECT race, year, min(""" + _date("race_date") + """) AS race_date FROM clean_races
      GROUP BY race, year HAVING min(""" + _date("race_date") + """) IS NOT NULL) e
  ON r.race = e.race AND r.year = e.year
GROUP BY r.race, r.year""")
RATE_RANKS_BY_YEAR = _q("""
SELECT year, race, total_runners, qualified_runners, rate, rate_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY rate DESC) AS INTEGER) AS rate_rank FROM (
    SELECT *, qualified_runners / total_runners AS rate FROM (""" + _counts("race, year") + """)
    WHERE total_runners >= 1000)) t WHERE rate_rank <= 5""")
RATE_CHANGES = _q("""
SELECT race, year, rate, lag(year) OVER w AS previous_year, lag(rate) OVER w AS previous_rate,
       rate - lag(rate) OVER w AS change
FROM (SELECT *, qualified_runners / total_runners AS rate FROM (""" + _counts("race, year") + """))
WINDOW w AS (PARTITION BY race ORDER BY year)""")
RATES_BY_PLACE = _q("""
SELECT state, city, CAST(count(*) AS BIGINT) AS total_runners,
       CAST(count(*) FILTER (WHERE qualified) AS BIGINT) AS qualified_runners,
       count(*) FILTER (WHERE qualified) / count(*) AS rate, CAST(count(DISTINCT race) AS BIGINT) AS races
FROM qualified_results GROUP BY state, city""")
ATHLETES_BY_YEAR = _q("""
SELECT year, new_standard, CAST(count(*) AS BIGINT) AS finishes,
       CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes,
       CAST(count(DISTINCT athlete_id) FILTER (WHERE qualified) AS BIGINT) AS qualified_athletes
FROM qualified_results GROUP BY year, new_standard""")
ATHLETE_HISTORY = _q("""
SELECT athlete_id, CAST(count(*) AS BIGINT) AS finishes,
       CAST(count(*) FILTER (WHERE qualified) AS BIGINT) AS qualified_finishes,
       min(year) AS first_year, max(year) AS last_year,
       min(year) FILTER (WHERE qualified) AS first_qualified_year, min(finish) AS best_finish
FROM qualified_results GROUP BY athlete_id""")
FINISH_QUARTILES_BY_BAND = _q("""
SELECT b.gender, b.age_group, s.limit_2020, s.limit_2026, b.finishes, b.p25_finish, b.p50_finish, b.p75_finish
FROM (SELECT gender, age_group, CAST(count(*) AS BIGINT) AS finishes, quantile_disc(finish, 0.25) AS p25_finish,
             quantile_disc(finish, 0.5) AS p50_finish, quantile_disc(finish, 0.75) AS p75_finish
      FROM clean_results GROUP BY gender, age_group) b
LEFT JOIN (SELECT DISTINCT gender, age_group, limit_2020, limit_2026 FROM clean_standards) s
  ON b.gender = s.gender AND b.age_group = s.age_group""")
IMPACT_OF_NEW_LIMITS = _q("""
SELECT r.year, r.gender, r.age_group, CAST(count(*) AS BIGINT) AS finishes,
       CAST(count(*) FILTER (WHERE finish < limit_2020) AS BIGINT) AS under_2020,
       CAST(count(*) FILTER (WHERE finish < limit_2026) AS BIGINT) AS under_2026,
       CAST(count(*) FILTER (WHERE finish < limit_2020 AND finish >= limit_2026) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE finish >= limit_2020 AND finish < limit_2026) AS BIGINT) AS gained
FROM clean_results r LEFT JOIN clean_standards s ON r.gender = s.gender AND r.age_group = s.age_group
GROUP BY r.year, r.gender, r.age_group""")
ATHLETES_BY_BUFFER = _q("""
SELECT b.entry_year, CAST(m.minute AS INTEGER) AS buffer_minutes, CAST(count(*) AS BIGINT) AS athletes
FROM (SELECT CAST(year(race_date + INTERVAL 4 MONTH) + 1 AS INTEGER) AS entry_year, athlete_id,
             max(CASE WHEN new_standard THEN limit_2026 ELSE limit_2020 END - finish) AS margin
      FROM judged
      WHERE finish < CASE WHEN new_standard THEN limit_2026 WHEN NOT new_standard THEN limit_2020 END
        AND athlete_id IS NOT NULL
      GROUP BY 1, 2) b, range(2000) m(minute)
WHERE b.margin >= 60 * m.minute
GROUP BY b.entry_year, m.minute""")
TAKE_UP_BY_BUFFER = _q("""
SELECT entry_year, CAST(margin // 60 AS INTEGER) AS buffer_minutes, CAST(count(*) AS BIGINT) AS qualified_athletes,
       CAST(count(*) FILTER (WHERE ran) AS BIGINT) AS ran, avg(CAST(ran AS INTEGER)) AS take_up
FROM (SELECT entry_year, margin, EXISTS (SELECT 1 FROM clean_results c WHERE c.race = 'Boston Marathon'
                                           AND c.year = b.entry_year AND c.athlete_id = b.athlete_id) AS ran
      FROM (SELECT CAST(year(race_date + INTERVAL 4 MONTH) + 1 AS INTEGER) AS entry_year, athlete_id,
                   max(CASE WHEN new_standard THEN limit_2026 ELSE limit_2020 END - finish) AS margin
            FROM judged
            WHERE finish < CASE WHEN new_standard THEN limit_2026 WHEN NOT new_standard THEN limit_2020 END
            GROUP BY 1, 2) b
      WHERE entry_year IN (SELECT year FROM clean_results WHERE race = 'Boston Marathon')) t
GROUP BY entry_year, margin // 60""")
CHANCES_BY_RACE_NUMBER = _q(""", numbered AS (
  SELECT athlete_id, qualified, row_number() OVER (PARTITION BY athlete_id ORDER BY race_date) AS n
  FROM (SELECT athlete_id, race_date, bool_or(qualified) AS qualified FROM qualified_results
        WHERE race_date IS NOT NULL GROUP BY athlete_id, race_date) r),
chances AS (
  SELECT n, count(*) AS at_risk, count(*) FILTER (WHERE qualified) AS passed
  FROM numbered a JOIN (SELECT athlete_id, min(n) FILTER (WHERE qualified) AS first FROM numbered GROUP BY athlete_id) f
    USING (athlete_id)
  WHERE first IS NULL OR n <= first GROUP BY n)
SELECT CAST(n AS INTEGER) AS race_number, CAST(at_risk AS BIGINT) AS at_risk, CAST(passed AS BIGINT) AS first_qualified,
       passed / at_risk AS chance,
       1 - (SELECT product(1 - b.passed / b.at_risk) FROM chances b WHERE b.n <= c.n) AS share_qualified
FROM chances c""")
RATES_BY_MONTH = _q("""
SELECT CAST(month(race_date) AS INTEGER) AS race_month, CAST(count(*) AS BIGINT) AS total_runners,
       CAST(count(*) FILTER (WHERE qualified) AS BIGINT) AS qualified_runners,
       avg(CAST(qualified AS INTEGER)) AS rate, avg(state_rate) AS expected_rate
FROM qualified_results q LEFT JOIN (
  SELECT state, avg(CAST(qualified AS INTEGER)) AS state_rate FROM qualified_results
  WHERE race_date IS NOT NULL GROUP BY state) s ON q.state = s.state AND q.race_date IS NOT NULL
GROUP BY month(race_date)""")
CHANGES_BETWEEN_RACES = _q("""
SELECT *, finish - previous_finish AS change_seconds, qualified <> previous_qualified AS crossed FROM (
  SELECT athlete_id, race_date, finish, qualified, lag(race_date) OVER w AS previous_date,
         lag(finish) OVER w AS previous_finish, lag(qualified) OVER w AS previous_qualified
  FROM (SELECT athlete_id, race_date, min(finish) AS finish, bool_or(qualified) AS qualified
        FROM qualified_results WHERE race_date IS NOT NULL GROUP BY athlete_id, race_date) r
  WINDOW w AS (PARTITION BY athlete_id ORDER BY race_date)) t
WHERE previous_date IS NOT NULL""")
REPEAT_QUALIFIER_COUNTS = _q("""
SELECT CAST(n AS INTEGER) AS years_qualified, CAST(count(*) AS BIGINT) AS athletes FROM (
  SELECT athlete_id, count(DISTINCT year) AS n FROM qualified_results WHERE qualified GROUP BY athlete_id) t
GROUP BY n""")
MARGINS = _q("""
SELECT result_id, year, race, gender, age_group, new_standard, finish, limit_seconds,
       limit_seconds - finish AS margin_seconds, coalesce(finish < limit_seconds, false) AS qualified
FROM margins""")
MARGIN_PERCENTILES = _q("""
SELECT g.year, g.new_standard, g.qualifiers, CAST(p50.p AS INTEGER) AS p50_margin,
       CAST(p90.p AS INTEGER) AS p90_margin
FROM (SELECT year, new_standard, CAST(count(*) AS BIGINT) AS qualifiers FROM q GROUP BY year, new_standard) g
JOIN """ + _lower_pct("margin_seconds", 1, 2, "q", "year, new_standard") + """ p50
  ON g.year = p50.year AND g.new_standard = p50.new_standard
JOIN """ + _lower_pct("margin_seconds", 9, 10, "q", "year, new_standard") + """ p90
  ON g.year = p90.year AND g.new_standard = p90.new_standard""",
    "q AS (SELECT *, limit_seconds - finish AS margin_seconds FROM margins WHERE finish < limit_seconds)")
FINISH_HISTOGRAM = _q("""
SELECT gender, CAST(600 * floor(finish / 600) AS INTEGER) AS bin_start, CAST(count(*) AS BIGINT) AS finishes
FROM clean_results GROUP BY gender, 600 * floor(finish / 600)""")
PREVIEW = _q("""
SELECT * FROM qualified_results
ORDER BY result_id NULLS FIRST, athlete_id NULLS FIRST, year NULLS FIRST, race NULLS FIRST,
         gender NULLS FIRST, age NULLS FIRST, age_group NULLS FIRST, finish NULLS FIRST,
         race_date NULLS FIRST, city NULLS FIRST, state NULLS FIRST, new_standard NULLS FIRST,
         qualified NULLS FIRST
LIMIT 20""")
GLM_DESIGN_CELLS = _q("""
SELECT year, gender, age_group, race, new_standard, CAST(CASE WHEN new_standard THEN 1 ELSE 0 END AS INTEGER) AS era,
       total_runners, qualified_runners AS successes, total_runners - qualified_runners AS failures
FROM cells WHERE new_standard IS NOT NULL""")
ERA_ODDS_RATIOS = _q("""
SELECT gender, age_group, a AS new_qualified, b AS new_failed, c AS old_qualified, d AS old_failed,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN ln((a * d) / (b * c)) END AS log_odds_ratio,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d) END AS std_error
FROM (SELECT gender, age_group,
        CAST(coalesce(sum(qualified_runners) FILTER (WHERE new_standard), 0) AS BIGINT) AS a,
        CAST(coalesce(sum(total_runners - qualified_runners) FILTER (WHERE new_standard), 0) AS BIGINT) AS b,
        CAST(coalesce(sum(qualified_runners) FILTER (WHERE NOT new_standard), 0) AS BIGINT) AS c,
        CAST(coalesce(sum(total_runners - qualified_runners) FILTER (WHERE NOT new_standard), 0) AS BIGINT) AS d
      FROM cells WHERE new_standard IS NOT NULL GROUP BY GROUPING SETS ((gender, age_group), ())) t""")
STAGED_LANDINGS = _q(
    "SELECT s.*, r.source_file, r.ingested_at FROM runner_results r, LATERAL (SELECT "
    + ", ".join(["r.result_id", "r.athlete_id"] + [f"{_trim('r.' + c)} AS {c}" for c in _RESULT_TEXT])
    + ") s")
ARRIVALS_PER_DAY = _q(f"""
SELECT CAST(ingested_at AS DATE) AS arrival_date, {_trim('race')} AS race, CAST(count(*) AS BIGINT) AS landed,
       CAST(count(DISTINCT result_id) AS BIGINT) AS result_ids
FROM runner_results GROUP BY 1, 2""")
LATE_ALERTS = _q("""
SELECT r.result_id, r.race, r.year, e.race_date, r.ingested_at,
       CAST(date_diff('day', e.race_date, CAST(r.ingested_at AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT result_id, """ + _trim("race") + " AS race, " + _int("year") + """ AS year, ingested_at FROM runner_results) r
JOIN (SELECT race, year, min(""" + _date("race_date") + """) AS race_date FROM clean_races
      GROUP BY race, year HAVING min(""" + _date("race_date") + """) IS NOT NULL) e
  ON r.race = e.race AND r.year = e.year
WHERE date_diff('day', e.race_date, CAST(r.ingested_at AS DATE)) > 30""")
NEWEST_RESULT_VERSIONS = _q("""
SELECT result_id, athlete_id, """ + ", ".join(
    f"{_trim(c)} AS {c}" for c in ("year", "race", "gender", "age", "age_group", "finish")) + """, ingested_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY result_id) AS versions,
         row_number() OVER (PARTITION BY result_id ORDER BY ingested_at DESC NULLS LAST,
           source_file DESC NULLS LAST, year DESC NULLS LAST, race DESC NULLS LAST,
           gender DESC NULLS LAST, age DESC NULLS LAST, age_group DESC NULLS LAST,
           finish DESC NULLS LAST, athlete_id ASC) AS rn
  FROM (SELECT DISTINCT * FROM runner_results) d) w
WHERE rn = 1""")
