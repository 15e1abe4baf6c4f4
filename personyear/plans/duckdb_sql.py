"""DuckDB SQL stating what each job returns, over the extracts registered
as views under their table names.

The statements are written independently of the Spark plans: spell years
come from a join with a calendar of 1 July dates, covered days from
expanding intervals day by day, "next" and "previous" lookups from
correlated subqueries.  Tests run both and compare the rows.
"""

from __future__ import annotations


def _label(y: int) -> str:
    return f"{y % 100:02d}{(y + 1) % 100:02d}"


def _flags(prefix: str, lo: int, hi: int, col: str = "y") -> str:
    return ", ".join(f"CAST({col} = {v} AS INTEGER) AS {prefix}_{_label(v)}"
                     for v in range(lo, hi + 1))


def _fy(x: str) -> str:
    return f"CAST(year({x}) - CASE WHEN month({x}) < 7 THEN 1 ELSE 0 END AS INTEGER)"


DV = "'Domestic Violence-No Offence'"
CALENDAR = "SELECT CAST(range AS INTEGER) AS y FROM range(1900, 2101)"


def _current(table: str, id_col: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {id_col} ORDER BY ingested_at DESC) = 1)")


def _day_first(x: str) -> str:
    return f"CAST(try_strptime(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '%d/%m/%Y') AS DATE)"


# --- outcome pairs (ppn, y) -------------------------------------------------

def dv_pairs(source: str = "victim_reports", lo: int | None = 2010, hi: int | None = 2018) -> str:
    window = f"AND {_fy('Event_Reported_date')} BETWEEN {lo} AND {hi}" if lo is not None else ""
    return (f"SELECT DISTINCT ppn, {_fy('Event_Reported_date')} AS y FROM {source} "
            f"WHERE Incident_Category = {DV} AND Event_Reported_date IS NOT NULL {window}")


def _anchor_pairs(spells: str, lo: int, hi: int) -> str:
    return f"""SELECT DISTINCT sp.ppn, CAST(COALESCE(c.y, year(sp.s)) AS INTEGER) AS y
FROM ({spells}) sp LEFT JOIN ({CALENDAR}) c
  ON make_date(c.y, 7, 1) >= CAST(sp.s AS DATE)
 AND CAST(make_date(c.y, 7, 1) AS TIMESTAMP) <= CAST(sp.e AS TIMESTAMP)
WHERE COALESCE(c.y, year(sp.s)) BETWEEN {lo} AND {hi}"""


def _overlap_pairs(spells: str, lo: int, hi: int) -> str:
    return f"""SELECT DISTINCT sp.ppn, c.y
FROM ({spells}) sp JOIN ({CALENDAR}) c
  ON CAST(make_date(c.y, 7, 1) AS TIMESTAMP) <= CAST(sp.e AS TIMESTAMP)
 AND CAST(make_date(c.y + 1, 7, 1) AS TIMESTAMP) > CAST(sp.s AS TIMESTAMP)
WHERE c.y BETWEEN {lo} AND {hi}"""


def hs_spells(source: str = "homeless_support") -> str:
    return (f"SELECT ppn, Initial_SP_Start AS s, Latest_SP_Finished AS e FROM {source} "
            "WHERE Initial_SP_Start IS NOT NULL AND Latest_SP_Finished IS NOT NULL "
            "AND Latest_SP_Finished >= Initial_SP_Start")


def jj_spells(source: str = "jj_admissions") -> str:
    return (f"SELECT PPN AS ppn, AdmissionDate AS s, COALESCE(DischargeDate, AdmissionDate) AS e "
            f"FROM {source} WHERE AdmissionDate IS NOT NULL "
            "AND NOT COALESCE(DischargeDate < AdmissionDate, FALSE)")


def sus_spells(source: str = "school_suspensions") -> str:
    s, e = _day_first("SUSPENSION_FROM_DATE"), _day_first("SUSPENSION_TO_DATE")
    return (f"SELECT ppn, s, e FROM (SELECT ppn, {s} AS s, {e} AS e FROM {source}) "
            "WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s")


def hs_pairs(rule: str = "anchor", source: str = "homeless_support") -> str:
    return (_anchor_pairs if rule == "anchor" else _overlap_pairs)(hs_spells(source), 2014, 2018)


def jj_pairs(rule: str = "anchor", source: str = "jj_admissions") -> str:
    return (_anchor_pairs if rule == "anchor" else _overlap_pairs)(jj_spells(source), 2010, 2018)


def sus_pairs(rule: str = "anchor", source: str = "school_suspensions") -> str:
    return (_anchor_pairs if rule == "anchor" else _overlap_pairs)(sus_spells(source), 2010, 2018)


def _wide(pairs: str, prefix: str, lo: int, hi: int) -> str:
    return f"SELECT ppn, {_flags(prefix, lo, hi)} FROM ({pairs}) p"


# --- indicators --------------------------------------------------------------

DOMESTIC_VIOLENCE_INDICATOR = _wide(dv_pairs(), "DV", 2010, 2018)
HOMELESSNESS_SERVICE_INDICATOR = _wide(hs_pairs(), "HS", 2014, 2018)
JUVENILE_JUSTICE_INDICATOR = _wide(jj_pairs(), "JJ_Adm", 2010, 2018)
SCHOOL_SUSPENSION_INDICATOR = _wide(sus_pairs(), "Sus", 2010, 2018)
HOMELESSNESS_SERVICE_INDICATOR_OVERLAP = _wide(hs_pairs("overlap"), "HS", 2014, 2018)
JUVENILE_JUSTICE_INDICATOR_OVERLAP = _wide(jj_pairs("overlap"), "JJ_Adm", 2010, 2018)
SCHOOL_SUSPENSION_INDICATOR_OVERLAP = _wide(sus_pairs("overlap"), "Sus", 2010, 2018)
DOMESTIC_VIOLENCE_INDICATOR_CURRENT = _wide(
    dv_pairs(_current("victim_reports", "report_id")), "DV", 2010, 2018)
HOMELESSNESS_SERVICE_INDICATOR_CURRENT = _wide(
    hs_pairs("anchor", _current("homeless_support", "support_period_id")), "HS", 2014, 2018)
JUVENILE_JUSTICE_INDICATOR_CURRENT = _wide(
    jj_pairs("anchor", _current("jj_admissions", "admission_id")), "JJ_Adm", 2010, 2018)
SCHOOL_SUSPENSION_INDICATOR_CURRENT = _wide(
    sus_pairs("anchor", _current("school_suspensions", "suspension_id")), "Sus", 2010, 2018)
DOMESTIC_VIOLENCE_INDICATOR_CUSTOM_WINDOW = _wide(dv_pairs(lo=2019, hi=2021), "DV", 2019, 2021)
PERSON_FY_PAIRS = f"SELECT ppn, y AS fy_start FROM ({dv_pairs(lo=None, hi=None)})"
DOMESTIC_VIOLENCE_PERSON_ROLLUP = (
    "SELECT ppn, " + ", ".join(f"CAST(max(CAST(y = {v} AS INTEGER)) AS INTEGER) AS DV_{_label(v)}"
                               for v in range(2010, 2019))
    + f" FROM ({dv_pairs()}) GROUP BY ppn")

# --- record-level ---------------------------------------------------------

VICTIM_REPORTS_CURRENT_VERSIONS = f"SELECT * FROM {_current('victim_reports', 'report_id')}"
HOMELESS_SUPPORT_CURRENT_VERSIONS = f"SELECT * FROM {_current('homeless_support', 'support_period_id')}"
JJ_ADMISSIONS_CURRENT_VERSIONS = f"SELECT * FROM {_current('jj_admissions', 'admission_id')}"
SCHOOL_SUSPENSIONS_CURRENT_VERSIONS = f"SELECT * FROM {_current('school_suspensions', 'suspension_id')}"

EVENT_FISCAL_YEAR = f"""SELECT report_id, ingested_at, {_fy('d')} AS fy_start, {_fy('d')} + 1 AS fy_end,
  lpad(CAST({_fy('d')} % 100 AS VARCHAR), 2, '0') || lpad(CAST(({_fy('d')} + 1) % 100 AS VARCHAR), 2, '0') AS fy_label
FROM (SELECT report_id, ingested_at, any_value(Event_Reported_date) AS d
      FROM victim_reports GROUP BY report_id, ingested_at)"""

SPELL_DURATION_DAYS = """SELECT admission_id, ingested_at,
  CAST(floor(date_diff('microsecond', s, e) / 86400000000.0) AS BIGINT) AS duration_days
FROM (SELECT admission_id, ingested_at, any_value(AdmissionDate) AS s, any_value(DischargeDate) AS e
      FROM jj_admissions GROUP BY admission_id, ingested_at)"""

SPELL_FY_ANCHORS = f"""WITH v AS (SELECT admission_id, ingested_at, any_value(AdmissionDate) AS s,
                  any_value(DischargeDate) AS e FROM jj_admissions GROUP BY admission_id, ingested_at)
SELECT v.admission_id, v.ingested_at,
  CASE WHEN v.s IS NULL OR v.e IS NULL THEN NULL
       ELSE COALESCE(list(make_date(c.y, 7, 1) ORDER BY c.y) FILTER (WHERE c.y IS NOT NULL), []) END AS anchors
FROM v LEFT JOIN ({CALENDAR}) c
  ON make_date(c.y, 7, 1) >= CAST(v.s AS DATE) AND CAST(make_date(c.y, 7, 1) AS TIMESTAMP) <= v.e
GROUP BY v.admission_id, v.ingested_at, v.s, v.e"""

SPELL_ANCHOR_ROWS = f"""WITH v AS (SELECT admission_id, ingested_at, any_value(AdmissionDate) AS s,
                  any_value(DischargeDate) AS d FROM jj_admissions GROUP BY admission_id, ingested_at),
c2 AS (SELECT admission_id, ingested_at, s, COALESCE(d, s) AS e FROM v
       WHERE s IS NOT NULL AND NOT COALESCE(d < s, FALSE))
SELECT c2.admission_id, c2.ingested_at, CAST(COALESCE(c.y, year(c2.s)) AS INTEGER) AS fy_start,
       CASE WHEN c.y IS NULL THEN NULL ELSE make_date(c.y, 7, 1) END AS anchor
FROM c2 LEFT JOIN ({CALENDAR}) c
  ON make_date(c.y, 7, 1) >= CAST(c2.s AS DATE) AND CAST(make_date(c.y, 7, 1) AS TIMESTAMP) <= c2.e"""

NEGATIVE_SPELL_FILTER = ("SELECT * FROM homeless_support "
                         "WHERE NOT COALESCE(Latest_SP_Finished < Initial_SP_Start, FALSE)")
EXACT_DUPLICATE_REMOVAL = "SELECT DISTINCT PPN AS ppn, AdmissionDate, DischargeDate FROM jj_admissions"

SCHOOL_SUSPENSION_DATES_PARSE = f"""WITH v AS (SELECT suspension_id, ingested_at, any_value(SUSPENSION_FROM_DATE) AS f,
                  any_value(SUSPENSION_TO_DATE) AS t FROM school_suspensions GROUP BY suspension_id, ingested_at),
p AS (SELECT *, {_day_first('f')} AS fd, {_day_first('t')} AS td,
        f IS NULL OR upper(regexp_replace(f, '^\\s+|\\s+$', '', 'g')) IN ('', 'NA', 'N/A', 'NULL', 'NAN') AS fm,
        t IS NULL OR upper(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) IN ('', 'NA', 'N/A', 'NULL', 'NAN') AS tm
      FROM v)
SELECT suspension_id, ingested_at, fd AS from_date, td AS to_date,
  CASE WHEN fm THEN 'missing' WHEN fd IS NOT NULL THEN 'ok' ELSE 'invalid' END AS from_status,
  CASE WHEN tm THEN 'missing' WHEN td IS NOT NULL THEN 'ok' ELSE 'invalid' END AS to_status
FROM p"""

_WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, '{_WS}') = '')"


VICTIM_REPORTS_VALIDATE = f"""WITH v AS (SELECT DISTINCT report_id, ingested_at, ppn, Event_Reported_date AS d,
                 Incident_Category AS c FROM victim_reports),
r AS (
  SELECT report_id, ingested_at, 'null_person' AS rule FROM v WHERE {_blank_sql('ppn')}
  UNION ALL SELECT report_id, ingested_at, 'null_date' FROM v WHERE d IS NULL
  UNION ALL SELECT report_id, ingested_at, 'date_out_of_range' FROM v
    WHERE d < TIMESTAMP '1990-01-01' OR d > ingested_at
  UNION ALL SELECT report_id, ingested_at, 'null_category' FROM v WHERE {_blank_sql('c')}
  UNION ALL SELECT report_id, ingested_at, 'ppn_format' FROM v
    WHERE NOT {_blank_sql('ppn')} AND NOT regexp_matches(ppn, '^[0-9]{{12}}$'))
SELECT DISTINCT report_id, ingested_at, rule FROM r"""

# --- victim reports ---------------------------------------------------------

_CURRENT_DV = (f"SELECT * FROM {_current('victim_reports', 'report_id')} "
               f"WHERE Incident_Category = {DV} AND Event_Reported_date IS NOT NULL")

CATEGORY_COUNTS_BY_FY = f"""SELECT Incident_Category AS category, {_fy('Event_Reported_date')} AS fy_start,
  count(*) AS n_rows, count(DISTINCT report_id) AS n_reports
FROM victim_reports WHERE Event_Reported_date IS NOT NULL GROUP BY 1, 2"""

TOP_PERSON_KEYS = """SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, ppn) AS INTEGER) AS rank, ppn, n_rows,
  CAST(n_rows AS DOUBLE) / (SELECT count(*) FROM victim_reports) AS share
FROM (SELECT ppn, count(*) AS n_rows FROM victim_reports WHERE ppn IS NOT NULL GROUP BY ppn)
ORDER BY n_rows DESC, ppn LIMIT 20"""

DV_REPORTS_CHILDREN_PRESENT = f"""SELECT report_id, ppn, {_fy('Event_Reported_date')} AS fy_start FROM ({_CURRENT_DV})
WHERE regexp_matches(narrative, '(?i)(^|[^[:alnum:]_])children\\s+present($|[^[:alnum:]_])')"""

DV_REPORTS_PER_PERSON_FY = f"""SELECT ppn, {_fy('Event_Reported_date')} AS fy_start, count(DISTINCT report_id) AS n_reports
FROM ({_CURRENT_DV}) WHERE {_fy('Event_Reported_date')} BETWEEN 2010 AND 2018 GROUP BY 1, 2"""

REPEAT_VICTIMISATION_365_DAYS = f"""WITH r AS ({_CURRENT_DV} AND ppn IS NOT NULL)
SELECT a.report_id, a.ppn, a.Event_Reported_date AS reported_at,
  (SELECT count(*) FROM r b WHERE b.ppn = a.ppn AND b.report_id <> a.report_id
     AND b.Event_Reported_date >= a.Event_Reported_date - INTERVAL 365 DAY
     AND b.Event_Reported_date < a.Event_Reported_date) AS prior_365d,
  CAST((SELECT count(*) FROM r b WHERE b.ppn = a.ppn AND b.report_id <> a.report_id
     AND b.Event_Reported_date >= a.Event_Reported_date - INTERVAL 365 DAY
     AND b.Event_Reported_date < a.Event_Reported_date) >= 2 AS INTEGER) AS repeat_victim
FROM r a"""

# --- custody --------------------------------------------------------------

_STAYS = f"""SELECT admission_id, PPN AS ppn, centre_code, AdmissionDate AS s,
  COALESCE(DischargeDate, AdmissionDate) AS e, legal_status
FROM {_current('jj_admissions', 'admission_id')}
WHERE PPN IS NOT NULL AND AdmissionDate IS NOT NULL AND NOT COALESCE(DischargeDate < AdmissionDate, FALSE)"""

_STAY_DAYS = f"""SELECT ppn, admission_id, centre_code,
  CAST(unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
FROM ({_STAYS})"""

CUSTODY_LEGAL_STATUS_BY_FY = f"""SELECT {_fy('AdmissionDate')} AS fy_start, COALESCE(legal_status, 'Unknown') AS legal_status,
  count(DISTINCT admission_id) AS n_admissions, count(DISTINCT PPN) AS n_persons
FROM {_current('jj_admissions', 'admission_id')} WHERE AdmissionDate IS NOT NULL GROUP BY 1, 2"""

CUSTODY_DAYS_PER_PERSON_FY = f"""SELECT ppn, {_fy('day')} AS fy_start, count(DISTINCT day) AS custody_days
FROM ({_STAY_DAYS}) GROUP BY 1, 2"""

CENTRE_DAILY_OCCUPANCY = f"""SELECT centre_code, day, count(DISTINCT ppn) AS in_custody
FROM ({_STAY_DAYS}) GROUP BY 1, 2"""

CUSTODY_READMISSION_365_DAYS = f"""WITH st AS ({_STAYS}),
n AS (SELECT a.admission_id, a.ppn, a.s AS admitted_at, a.e AS discharged_at,
        (SELECT min(b.s) FROM st b WHERE b.ppn = a.ppn AND b.s > a.e) AS nxt FROM st a)
SELECT admission_id, ppn, admitted_at, discharged_at,
  CAST(floor(date_diff('microsecond', discharged_at, nxt) / 86400000000.0) AS BIGINT) AS days_to_next,
  CAST(COALESCE(nxt <= discharged_at + INTERVAL 365 DAY, FALSE) AS INTEGER) AS readmitted
FROM n"""

CUSTODY_EPISODES = f"""WITH st AS (SELECT *, CAST(s AS DATE) AS fd, CAST(e AS DATE) AS ld FROM ({_STAYS})),
o AS (SELECT *, max(ld) OVER (PARTITION BY ppn ORDER BY fd, ld ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM st),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR fd > reach + 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY ppn ORDER BY fd, ld ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM o)
SELECT ppn, min(s) AS episode_start, max(e) AS episode_end, count(DISTINCT admission_id) AS n_admissions
FROM g GROUP BY ppn, ep"""

# --- homelessness support and suspensions ------------------------------------

_PERIODS = f"""SELECT * FROM {_current('homeless_support', 'support_period_id')}
WHERE NOT COALESCE(Latest_SP_Finished < Initial_SP_Start, FALSE)"""

AGENCY_CLIENTS_PER_FY = f"""WITH p AS (SELECT support_period_id, ppn, agency_id, CAST(Initial_SP_Start AS DATE) AS fd,
  COALESCE(CAST(Latest_SP_Finished AS DATE), DATE '2021-06-30') AS ld FROM ({_PERIODS}))
SELECT agency_id, c.y AS fy_start, count(DISTINCT support_period_id) AS n_periods, count(DISTINCT ppn) AS n_clients
FROM p JOIN ({CALENDAR}) c ON p.fd <= make_date(c.y + 1, 6, 30) AND p.ld >= make_date(c.y, 7, 1)
GROUP BY 1, 2"""

OPEN_SUPPORT_PERIODS_AS_OF = f"""SELECT support_period_id, ppn, agency_id, CAST(Initial_SP_Start AS DATE) AS started,
  CAST(date_diff('day', CAST(Initial_SP_Start AS DATE), DATE '2020-06-30') AS BIGINT) AS days_open
FROM ({_PERIODS}) WHERE CAST(Initial_SP_Start AS DATE) <= DATE '2020-06-30'
  AND (Latest_SP_Finished IS NULL OR CAST(Latest_SP_Finished AS DATE) >= DATE '2020-06-30')"""

SUPPORT_DAYS_PER_PERSON_FY = f"""WITH d AS (SELECT ppn, CAST(unnest(generate_series(CAST(Initial_SP_Start AS DATE),
    COALESCE(CAST(Latest_SP_Finished AS DATE), DATE '2021-06-30'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({_PERIODS}) WHERE ppn IS NOT NULL)
SELECT ppn, {_fy('day')} AS fy_start, count(DISTINCT day) AS support_days FROM d GROUP BY 1, 2"""

SUPPORT_DURING_CUSTODY = f"""WITH p AS (SELECT support_period_id, ppn, CAST(Initial_SP_Start AS DATE) AS fd,
  COALESCE(CAST(Latest_SP_Finished AS DATE), DATE '2021-06-30') AS ld FROM ({_PERIODS})
  WHERE ppn IS NOT NULL AND Initial_SP_Start IS NOT NULL),
st AS (SELECT admission_id, ppn, CAST(s AS DATE) AS fd, CAST(e AS DATE) AS ld FROM ({_STAYS}))
SELECT p.support_period_id, st.admission_id, p.ppn,
  CAST(date_diff('day', greatest(p.fd, st.fd), least(p.ld, st.ld)) + 1 AS BIGINT) AS overlap_days
FROM p JOIN st ON p.ppn = st.ppn AND greatest(p.fd, st.fd) <= least(p.ld, st.ld)"""

_SUS = f"""SELECT *, {_day_first('SUSPENSION_FROM_DATE')} AS fd, {_day_first('SUSPENSION_TO_DATE')} AS td
FROM {_current('school_suspensions', 'suspension_id')}"""

SUSPENSIONS_PER_SCHOOL_FY = f"""SELECT school_id, {_fy('fd')} AS fy_start, count(DISTINCT suspension_id) AS n_suspensions,
  count(DISTINCT ppn) AS n_students,
  count(DISTINCT CASE WHEN suspension_type = 'Long' THEN suspension_id END) AS n_long
FROM ({_SUS}) WHERE fd IS NOT NULL GROUP BY 1, 2"""

SUSPENSION_DAYS_PER_STUDENT_FY = f"""WITH d AS (SELECT ppn, CAST(unnest(generate_series(fd, td, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({_SUS}) WHERE ppn IS NOT NULL AND fd IS NOT NULL AND td IS NOT NULL AND td >= fd)
SELECT ppn, {_fy('day')} AS fy_start, count(DISTINCT day) AS suspended_days FROM d GROUP BY 1, 2"""

# --- across outcomes ----------------------------------------------------------

_ALL_PAIRS = f"""SELECT 'DV' AS outcome, ppn, y FROM ({dv_pairs()}) WHERE ppn IS NOT NULL
UNION SELECT 'HS', ppn, y FROM ({hs_pairs()}) WHERE ppn IS NOT NULL
UNION SELECT 'JJ_Adm', ppn, y FROM ({jj_pairs()}) WHERE ppn IS NOT NULL
UNION SELECT 'Sus', ppn, y FROM ({sus_pairs()}) WHERE ppn IS NOT NULL"""

_PERSON_YEAR = f"""SELECT ppn, y,
  max(CAST(outcome = 'DV' AS INTEGER)) AS dv, max(CAST(outcome = 'HS' AS INTEGER)) AS hs,
  max(CAST(outcome = 'JJ_Adm' AS INTEGER)) AS jj, max(CAST(outcome = 'Sus' AS INTEGER)) AS sus
FROM ({_ALL_PAIRS}) GROUP BY ppn, y"""

ALL_OUTCOMES_PERSON_FY = f"SELECT ppn, y AS fy_start, dv, hs, jj, sus FROM ({_PERSON_YEAR})"

PERSON_FY_PANEL = f"""WITH f AS ({_PERSON_YEAR}), persons AS (SELECT DISTINCT ppn FROM f),
yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2010, 2019))
SELECT p.ppn, yrs.y AS fy_start, COALESCE(f.dv, 0) AS dv,
  CASE WHEN yrs.y >= 2014 THEN COALESCE(f.hs, 0) END AS hs, COALESCE(f.jj, 0) AS jj, COALESCE(f.sus, 0) AS sus
FROM persons p CROSS JOIN yrs LEFT JOIN f ON f.ppn = p.ppn AND f.y = yrs.y"""

_GRID = """SELECT o.outcome, CAST(r.range AS INTEGER) AS fy_start
FROM (VALUES ('DV', 2010), ('HS', 2014), ('JJ_Adm', 2010), ('Sus', 2010)) o(outcome, lo),
     range(2010, 2019) r WHERE r.range >= o.lo"""

PERSONS_FLAGGED_PER_FY = f"""SELECT g.outcome, g.fy_start, COALESCE(c.n, 0) AS n_persons FROM ({_GRID}) g
LEFT JOIN (SELECT outcome, y, count(DISTINCT ppn) AS n FROM ({_ALL_PAIRS}) GROUP BY 1, 2) c
  ON c.outcome = g.outcome AND c.y = g.fy_start"""

OUTCOME_COOCCURRENCE_BY_FY = f"""WITH f AS ({_PERSON_YEAR}),
pairs(a, b) AS (VALUES ('dv','hs'), ('dv','jj'), ('dv','sus'), ('hs','jj'), ('hs','sus'), ('jj','sus')),
yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2014, 2019))
SELECT yrs.y AS fy_start, pairs.a AS outcome_a, pairs.b AS outcome_b,
  (SELECT count(*) FROM f WHERE f.y = yrs.y AND
     (CASE pairs.a WHEN 'dv' THEN f.dv WHEN 'hs' THEN f.hs WHEN 'jj' THEN f.jj ELSE f.sus END) = 1 AND
     (CASE pairs.b WHEN 'dv' THEN f.dv WHEN 'hs' THEN f.hs WHEN 'jj' THEN f.jj ELSE f.sus END) = 1) AS n_persons
FROM yrs, pairs"""

FIRST_FLAGGED_FY = f"""SELECT ppn, outcome, CAST(min(y) AS INTEGER) AS first_fy, CAST(count(DISTINCT y) AS INTEGER) AS n_years
FROM ({_ALL_PAIRS}) GROUP BY 1, 2"""

LONGEST_CONSECUTIVE_DV_YEARS = f"""WITH p AS (SELECT ppn, y FROM ({dv_pairs()}) WHERE ppn IS NOT NULL),
r AS (SELECT ppn, y - row_number() OVER (PARTITION BY ppn ORDER BY y) AS g, y FROM p),
runs AS (SELECT ppn, min(y) AS run_start, count(*) AS run_length FROM r GROUP BY ppn, g)
SELECT ppn, CAST(arg_max(run_start, run_length * 10000 - run_start) AS INTEGER) AS run_start,
  CAST(max(run_length) AS INTEGER) AS run_length, CAST(count(*) AS INTEGER) AS n_runs
FROM runs GROUP BY ppn"""

DV_THEN_CUSTODY_NEXT_FY = f"""SELECT DISTINCT d.ppn, d.y AS fy_start FROM ({dv_pairs()}) d JOIN ({jj_pairs()}) j
ON d.ppn = j.ppn AND j.y = d.y + 1"""

SUSPENSION_COHORT_CUSTODY_FOLLOWUP = f"""WITH c AS (SELECT ppn, min(y) AS cohort FROM ({sus_pairs()}) WHERE ppn IS NOT NULL GROUP BY ppn),
j AS (SELECT * FROM ({jj_pairs()}) WHERE ppn IS NOT NULL),
yrs AS (SELECT CAST(range AS INTEGER) AS cohort_fy FROM range(2010, 2017)),
per AS (SELECT c.cohort, count(*) AS n,
          count(*) FILTER (WHERE EXISTS (SELECT 1 FROM j WHERE j.ppn = c.ppn AND j.y BETWEEN c.cohort AND c.cohort + 2)) AS k
        FROM c GROUP BY c.cohort)
SELECT yrs.cohort_fy, COALESCE(per.n, 0) AS n_students, COALESCE(per.k, 0) AS n_with_custody,
  CASE WHEN COALESCE(per.n, 0) > 0 THEN CAST(per.k AS DOUBLE) / per.n END AS share
FROM yrs LEFT JOIN per ON per.cohort = yrs.cohort_fy"""

ANCHOR_VS_OVERLAP_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT '{code}' AS outcome, ppn, y AS fy_start, 'anchor' AS only_in FROM (({fn('anchor')}) EXCEPT ({fn('overlap')}))
UNION ALL SELECT '{code}', ppn, y, 'overlap' FROM (({fn('overlap')}) EXCEPT ({fn('anchor')}))"""
    for code, fn in (("HS", hs_pairs), ("JJ_Adm", jj_pairs), ("Sus", sus_pairs)))

SOURCE_PRESENCE_COMBINATIONS = """WITH k AS (
  SELECT ppn, 'dv' AS src FROM victim_reports WHERE ppn IS NOT NULL
  UNION SELECT ppn, 'hs' FROM homeless_support WHERE ppn IS NOT NULL
  UNION SELECT PPN, 'jj' FROM jj_admissions WHERE PPN IS NOT NULL
  UNION SELECT ppn, 'sus' FROM school_suspensions WHERE ppn IS NOT NULL),
p AS (SELECT ppn, max(CAST(src = 'dv' AS INTEGER)) AS in_dv, max(CAST(src = 'hs' AS INTEGER)) AS in_hs,
        max(CAST(src = 'jj' AS INTEGER)) AS in_jj, max(CAST(src = 'sus' AS INTEGER)) AS in_sus
      FROM k GROUP BY ppn)
SELECT in_dv, in_hs, in_jj, in_sus, count(*) AS n_persons FROM p GROUP BY 1, 2, 3, 4"""

DAYS_FROM_DV_TO_CUSTODY = f"""WITH f AS (SELECT ppn, min(Event_Reported_date) AS first_report_at FROM ({_CURRENT_DV})
           WHERE ppn IS NOT NULL GROUP BY ppn),
n AS (SELECT f.ppn, f.first_report_at, (SELECT min(s) FROM ({_STAYS}) st WHERE st.ppn = f.ppn AND st.s > f.first_report_at) AS nxt
      FROM f)
SELECT ppn, first_report_at, nxt AS next_admission_at,
  CAST(floor(date_diff('microsecond', first_report_at, nxt) / 86400000000.0) AS BIGINT) AS days
FROM n WHERE nxt IS NOT NULL"""

# --- run reports -------------------------------------------------------------

LATE_ARRIVALS_BY_FY = f"""WITH v AS (
  SELECT 'victim_reports' AS table_name, report_id AS id, ingested_at, any_value(Event_Reported_date) AS d
    FROM victim_reports GROUP BY 2, 3
  UNION ALL SELECT 'homeless_support', support_period_id, ingested_at, any_value(Initial_SP_Start)
    FROM homeless_support GROUP BY 2, 3
  UNION ALL SELECT 'jj_admissions', admission_id, ingested_at, any_value(AdmissionDate)
    FROM jj_admissions GROUP BY 2, 3
  UNION ALL SELECT 'school_suspensions', suspension_id, ingested_at,
    CAST(any_value({_day_first('SUSPENSION_FROM_DATE')}) AS TIMESTAMP) FROM school_suspensions GROUP BY 2, 3)
SELECT table_name, {_fy('d')} AS fy_start, count(*) AS n_versions,
  count(*) FILTER (WHERE ingested_at > d + INTERVAL 90 DAY) AS n_late,
  CAST(count(*) FILTER (WHERE ingested_at > d + INTERVAL 90 DAY) AS DOUBLE) / count(*) AS late_share
FROM v WHERE d IS NOT NULL GROUP BY 1, 2"""


def _quality(table: str, id_col: str, person: str, start: str, end: str | None,
             text: bool) -> str:
    def usable(c: str) -> str:
        return f"({_day_first(c)} IS NOT NULL)" if text else f"({c} IS NOT NULL)"

    def val(c: str) -> str:
        return _day_first(c) if text else c

    checks = [
        ("exact_copy", f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"),
        ("superseded", f"(SELECT count(*) FROM {table} t WHERE t.ingested_at < "
                       f"(SELECT max(u.ingested_at) FROM {table} u WHERE u.{id_col} = t.{id_col}))"),
        ("null_person", f"(SELECT count(*) FROM {table} WHERE {person} IS NULL)"),
        ("null_start", f"(SELECT count(*) FROM {table} WHERE NOT {usable(start)})"),
    ]
    if end:
        checks += [
            ("null_end", f"(SELECT count(*) FROM {table} WHERE NOT {usable(end)})"),
            ("negative_spell", f"(SELECT count(*) FROM {table} WHERE {usable(start)} AND {usable(end)} "
                               f"AND {val(end)} < {val(start)})"),
        ]
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{name}' AS check_name, "
                              f"CAST({expr} AS BIGINT) AS n_rows" for name, expr in checks)


EXTRACT_QUALITY_REPORT = " UNION ALL ".join([
    _quality("victim_reports", "report_id", "ppn", "Event_Reported_date", None, False),
    _quality("homeless_support", "support_period_id", "ppn", "Initial_SP_Start", "Latest_SP_Finished", False),
    _quality("jj_admissions", "admission_id", "PPN", "AdmissionDate", "DischargeDate", False),
    _quality("school_suspensions", "suspension_id", "ppn", "SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE", True),
])


def _changes(table: str, id_col: str, cols: list[str]) -> str:
    changed = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in sorted(cols))
    return f"""SELECT '{table}' AS table_name, CAST({id_col} AS BIGINT) AS record_id, CAST(count(*) AS INTEGER) AS n_versions,
  min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded,
  list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
FROM (SELECT DISTINCT ON ({id_col}, ingested_at) * FROM {table}) GROUP BY {id_col} HAVING count(*) >= 2"""


CORRECTION_AUDIT = " UNION ALL ".join([
    _changes("victim_reports", "report_id",
             ["ppn", "Event_Reported_date", "Incident_Category", "premises_type", "narrative"]),
    _changes("homeless_support", "support_period_id",
             ["ppn", "agency_id", "Initial_SP_Start", "Latest_SP_Finished"]),
    _changes("jj_admissions", "admission_id",
             ["PPN", "centre_code", "AdmissionDate", "DischargeDate", "legal_status"]),
    _changes("school_suspensions", "suspension_id",
             ["ppn", "school_id", "SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE", "suspension_type"]),
])

LOAD_VOLUME_BY_DAY = """WITH r AS (
  SELECT 'victim_reports' AS table_name, report_id AS id, ingested_at FROM victim_reports
  UNION ALL SELECT 'homeless_support', support_period_id, ingested_at FROM homeless_support
  UNION ALL SELECT 'jj_admissions', admission_id, ingested_at FROM jj_admissions
  UNION ALL SELECT 'school_suspensions', suspension_id, ingested_at FROM school_suspensions)
SELECT table_name, CAST(ingested_at AS DATE) AS load_date, count(*) AS n_rows,
  count(DISTINCT (id, ingested_at)) AS n_versions FROM r GROUP BY 1, 2"""

VICTIM_REPORTS_CSV_LOAD = "SELECT ppn, Event_Reported_date, Incident_Category FROM victim_reports"

QUARANTINE_SUMMARY = f"""SELECT 'HS' AS outcome, CASE WHEN Initial_SP_Start IS NULL THEN 'null Initial_SP_Start'
    ELSE 'null Latest_SP_Finished' END AS reason, count(*) AS n_rows
  FROM homeless_support WHERE Initial_SP_Start IS NULL OR Latest_SP_Finished IS NULL GROUP BY 1, 2
UNION ALL SELECT 'JJ_Adm', 'null AdmissionDate', count(*) FROM jj_admissions
  WHERE AdmissionDate IS NULL HAVING count(*) > 0
UNION ALL SELECT 'Sus', reason, count(*) FROM (
  SELECT CASE WHEN {_day_first('SUSPENSION_FROM_DATE')} IS NULL THEN
           (CASE WHEN SUSPENSION_FROM_DATE IS NULL OR upper(regexp_replace(SUSPENSION_FROM_DATE, '^\\s+|\\s+$', '', 'g'))
                 IN ('', 'NA', 'N/A', 'NULL', 'NAN') THEN 'missing' ELSE 'invalid' END) || ' SUSPENSION_FROM_DATE'
         WHEN {_day_first('SUSPENSION_TO_DATE')} IS NULL THEN
           (CASE WHEN SUSPENSION_TO_DATE IS NULL OR upper(regexp_replace(SUSPENSION_TO_DATE, '^\\s+|\\s+$', '', 'g'))
                 IN ('', 'NA', 'N/A', 'NULL', 'NAN') THEN 'missing' ELSE 'invalid' END) || ' SUSPENSION_TO_DATE'
         END AS reason
  FROM school_suspensions) WHERE reason IS NOT NULL GROUP BY 1, 2"""

OUTCOME_TRANSITIONS_BY_FY = f"""WITH f AS ({_PERSON_YEAR}),
names(n) AS (VALUES ('dv'), ('hs'), ('jj'), ('sus')),
yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2010, 2018)),
flag AS (SELECT ppn, y, 'dv' AS o FROM f WHERE dv = 1 UNION ALL SELECT ppn, y, 'hs' FROM f WHERE hs = 1
         UNION ALL SELECT ppn, y, 'jj' FROM f WHERE jj = 1 UNION ALL SELECT ppn, y, 'sus' FROM f WHERE sus = 1)
SELECT yrs.y AS fy_start, a.n AS outcome_from, b.n AS outcome_to,
  CASE WHEN (a.n <> 'hs' OR yrs.y >= 2014) AND (b.n <> 'hs' OR yrs.y >= 2013) THEN
  (SELECT count(*) FROM flag x JOIN flag z ON x.ppn = z.ppn AND z.y = x.y + 1
    WHERE x.y = yrs.y AND x.o = a.n AND z.o = b.n) END AS n_persons
FROM yrs, names a, names b"""

CUSTODY_EPISODES_PER_PERSON_FY = f"""SELECT ppn, {_fy('episode_start')} AS fy_start, count(*) AS n_episodes,
  max(date_diff('day', CAST(episode_start AS DATE), CAST(episode_end AS DATE)) + 1) AS longest_days
FROM ({CUSTODY_EPISODES}) GROUP BY 1, 2"""


# --- re-linked keys ----------------------------------------------------------

# Every changed key is carried through the linkage runs one by one.
ALL_OUTCOMES_RELINKED = f"""WITH RECURSIVE runs AS (
  SELECT old_ppn, new_ppn, CAST(dense_rank() OVER (ORDER BY changed_at) AS INTEGER) AS run
  FROM (SELECT DISTINCT old_ppn, new_ppn, changed_at FROM person_key_crosswalk)),
walk AS (SELECT DISTINCT old_ppn AS k, old_ppn AS held, 0 AS run FROM runs
  UNION ALL SELECT w.k, COALESCE(r.new_ppn, w.held), w.run + 1
  FROM walk w LEFT JOIN runs r ON r.run = w.run + 1 AND r.old_ppn = w.held WHERE w.run < (SELECT max(run) FROM runs))
SELECT COALESCE(w.held, f.ppn) AS ppn, f.y AS fy_start, max(dv) AS dv, max(hs) AS hs, max(jj) AS jj, max(sus) AS sus
FROM ({_PERSON_YEAR}) f LEFT JOIN (SELECT * FROM walk WHERE run = (SELECT max(run) FROM runs)) w ON w.k = f.ppn
GROUP BY 1, 2"""


def _by_itself(table: str, id_col: str) -> str:
    """Current versions with the record's id in place of the person."""
    return f"(SELECT * REPLACE (CAST({id_col} AS VARCHAR) AS ppn) FROM {_current(table, id_col)})"


def _key_changes(table: str, id_col: str, pairs: str) -> str:
    return f"""SELECT '{table}' AS table_name, a AS old_ppn, b AS new_ppn, count(*) AS n_records,
  count(*) FILTER (WHERE CAST(id AS VARCHAR) IN (SELECT ppn FROM ({pairs}))) AS n_flagged
FROM (SELECT DISTINCT id, first_value(ppn) OVER w AS a, last_value(ppn) OVER w AS b FROM (
    SELECT {id_col} AS id, ppn, ingested_at, 0 AS again FROM {table}
    UNION ALL SELECT {id_col}, ppn, ingested_at, 1 FROM {table}_rekeyed WHERE {id_col} IN (SELECT {id_col} FROM {table}))
  WINDOW w AS (PARTITION BY id ORDER BY ingested_at, again ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE a IS DISTINCT FROM b GROUP BY a, b"""


PERSON_KEY_LINKAGE_CHANGES = " UNION ALL ".join([
    _key_changes("victim_reports", "report_id", dv_pairs(_by_itself("victim_reports", "report_id"))),
    _key_changes("homeless_support", "support_period_id", hs_pairs(source=_by_itself("homeless_support", "support_period_id"))),
    _key_changes("jj_admissions", "admission_id", jj_pairs(source=_by_itself("jj_admissions", "admission_id"))),
    _key_changes("school_suspensions", "suspension_id", sus_pairs(source=_by_itself("school_suspensions", "suspension_id")))])

_CURRENT_PAIRS = " UNION ALL ".join(f"SELECT '{code}' AS outcome, ppn, y FROM ({pairs}) WHERE ppn IS NOT NULL" for code, pairs in (
    ("DV", dv_pairs(_current("victim_reports", "report_id"))),
    ("HS", hs_pairs(source=_current("homeless_support", "support_period_id"))),
    ("JJ_Adm", jj_pairs(source=_current("jj_admissions", "admission_id"))),
    ("Sus", sus_pairs(source=_current("school_suspensions", "suspension_id")))))

ALL_OUTCOMES_CURRENT = f"""SELECT ppn, y AS fy_start, max(CAST(outcome = 'DV' AS INTEGER)) AS dv,
  max(CAST(outcome = 'HS' AS INTEGER)) AS hs, max(CAST(outcome = 'JJ_Adm' AS INTEGER)) AS jj,
  max(CAST(outcome = 'Sus' AS INTEGER)) AS sus FROM ({_CURRENT_PAIRS}) GROUP BY 1, 2"""

# --- for evaluators ----------------------------------------------------------


def _flagged_before(cutoff: int) -> str:
    def rows(table: str) -> str:
        return f"(SELECT * FROM {table} WHERE ingested_at < TIMESTAMP '{cutoff}-07-01')"
    return " UNION ALL ".join(
        f"SELECT {cutoff} AS c, '{code}' AS outcome, y, count(DISTINCT ppn) AS n FROM ({pairs}) GROUP BY y" for code, pairs in (
            ("DV", dv_pairs(rows("victim_reports"))), ("HS", hs_pairs(source=rows("homeless_support"))),
            ("JJ_Adm", jj_pairs(source=rows("jj_admissions"))), ("Sus", sus_pairs(source=rows("school_suspensions")))))


INDICATOR_COMPLETENESS_BY_LOAD_DATE = f"""WITH n AS ({" UNION ALL ".join(map(_flagged_before, [*range(2011, 2022), 9999]))})
SELECT g.outcome, g.fy_start, make_date(CAST(c.range AS INTEGER), 7, 1) AS loaded_before, COALESCE(n.n, 0) AS n_persons,
  CASE WHEN e.n > 0 THEN CAST(COALESCE(n.n, 0) AS DOUBLE) / e.n END AS share_of_final
FROM ({_GRID}) g JOIN range(2011, 2022) c ON c.range > g.fy_start
LEFT JOIN n ON n.c = c.range AND n.outcome = g.outcome AND n.y = g.fy_start
LEFT JOIN n e ON e.c = 9999 AND e.outcome = g.outcome AND e.y = g.fy_start"""


def _no_text(x: str) -> str:
    return f"({x} IS NULL OR upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')) IN ('', 'NA', 'N/A', 'NULL', 'NAN'))"


_FROM, _TO = "SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE"
INDICATOR_WINDOW_SUMMARY = f"""WITH r AS (
  SELECT 'DV' AS outcome, Event_Reported_date AS d, Event_Reported_date IS NULL AS missing, FALSE AS invalid, ingested_at
    FROM victim_reports WHERE Incident_Category = {DV}
  UNION ALL SELECT 'HS', Initial_SP_Start, Initial_SP_Start IS NULL OR Latest_SP_Finished IS NULL, FALSE, ingested_at
    FROM homeless_support
  UNION ALL SELECT 'JJ_Adm', AdmissionDate, AdmissionDate IS NULL, FALSE, ingested_at FROM jj_admissions
  UNION ALL SELECT 'Sus', CAST({_day_first(_FROM)} AS TIMESTAMP), {_no_text(_FROM)} OR {_no_text(_TO)},
    NOT ({_no_text(_FROM)} OR {_no_text(_TO)}) AND ({_day_first(_FROM)} IS NULL OR {_day_first(_TO)} IS NULL), ingested_at
    FROM school_suspensions),
g AS ({_GRID} UNION ALL SELECT unnest(['DV', 'HS', 'JJ_Adm', 'Sus']), NULL),
s AS (SELECT outcome, {_fy('d')} AS y, count(*) AS n, count(*) FILTER (WHERE missing) AS m, count(*) FILTER (WHERE invalid) AS i,
  count(*) FILTER (WHERE ingested_at > d + INTERVAL 90 DAY) AS late FROM r GROUP BY 1, 2)
SELECT g.outcome, g.fy_start, COALESCE(p.n_persons, 0) AS n_persons, COALESCE(s.m, 0) AS n_missing, COALESCE(s.i, 0) AS n_invalid,
  CASE WHEN g.fy_start IS NOT NULL AND s.n > 0 THEN CAST(s.late AS DOUBLE) / s.n END AS late_share
FROM g LEFT JOIN s ON s.outcome = g.outcome AND s.y IS NOT DISTINCT FROM g.fy_start
LEFT JOIN ({PERSONS_FLAGGED_PER_FY}) p ON p.outcome = g.outcome AND p.fy_start = g.fy_start"""

SUPPORT_MATCHED_COMPARISON = f"""WITH f AS ({_ALL_PAIRS}),
starts AS (SELECT ppn, min(y) AS s FROM f WHERE outcome = 'HS' GROUP BY 1),
grid AS (SELECT CAST(s.range AS INTEGER) AS s, o.code, CAST(y.range AS INTEGER) AS y
  FROM range(2014, 2018) s, (VALUES ('DV'), ('JJ_Adm'), ('Sus')) o(code), range(2011, 2019) y WHERE y.range >= s.range - 3),
past AS (SELECT g.s, f.ppn, string_agg(f.outcome || f.y, ',' ORDER BY f.outcome, f.y) AS history
  FROM f JOIN grid g ON g.code = f.outcome AND g.y = f.y AND f.y < g.s GROUP BY 1, 2),
people AS (SELECT past.*, starts.s IS NOT NULL AS helped FROM past LEFT JOIN starts USING (ppn)
  WHERE starts.s IS NULL OR starts.s = past.s),
w AS (SELECT *, CAST(count(*) FILTER (WHERE helped) OVER h AS DOUBLE) AS a, count(*) FILTER (WHERE NOT helped) OVER h AS b
  FROM people WINDOW h AS (PARTITION BY s, history)),
totals AS (SELECT s, count(*) FILTER (WHERE helped) AS n, count(*) FILTER (WHERE helped AND b > 0) AS m FROM w GROUP BY s),
hits AS (SELECT w.s, f.outcome, f.y, count(*) FILTER (WHERE helped AND b > 0) AS x, sum(a / b) FILTER (WHERE NOT helped) AS z
  FROM w JOIN f USING (ppn) GROUP BY 1, 2, 3)
SELECT g.s AS support_fy, CASE g.code WHEN 'DV' THEN 'dv' WHEN 'Sus' THEN 'sus' ELSE 'jj' END AS outcome, g.y AS fy_start,
  COALESCE(t.n, 0) AS n_supported, COALESCE(t.m, 0) AS n_matched,
  CASE WHEN t.m > 0 THEN CAST(COALESCE(h.x, 0) AS DOUBLE) / t.m END AS supported_share,
  CASE WHEN t.m > 0 THEN COALESCE(h.z, 0) / t.m END AS comparison_share
FROM grid g LEFT JOIN totals t ON t.s = g.s LEFT JOIN hits h ON h.s = g.s AND h.outcome = g.code AND h.y = g.y"""


# --- following persons up ------------------------------------------------------

DV_TO_CUSTODY_SURVIVAL = f"""
WITH f AS (
  SELECT ppn, min(Event_Reported_date) AS s FROM {_current('victim_reports', 'report_id')}
  WHERE ppn IS NOT NULL AND Incident_Category = {DV} AND Event_Reported_date >= TIMESTAMP '1990-01-01' GROUP BY ppn
), a AS (
  SELECT PPN AS ppn, AdmissionDate AS t FROM {_current('jj_admissions', 'admission_id')}
  WHERE PPN IS NOT NULL AND AdmissionDate < TIMESTAMP '2021-01-01' AND NOT COALESCE(DischargeDate < AdmissionDate, FALSE)
), p AS (
  SELECT {_fy('s')} AS cohort_fy, e IS NOT NULL AS hit,
         date_diff('microsecond', s, COALESCE(e, TIMESTAMP '2021-01-01')) // 86400000000 AS d
  FROM (SELECT s, (SELECT min(t) FROM a WHERE a.ppn = f.ppn AND t > s) AS e FROM f)
  WHERE {_fy('s')} BETWEEN 2010 AND 2018
), days AS (SELECT DISTINCT cohort_fy, d FROM p WHERE hit UNION SELECT DISTINCT cohort_fy, 0 FROM p),
r AS (
  SELECT days.cohort_fy, days.d, count(*) FILTER (p.d >= days.d) AS n, count(*) FILTER (p.d = days.d AND hit) AS k
  FROM days JOIN p USING (cohort_fy) GROUP BY ALL
)
SELECT cohort_fy, CAST(d AS INTEGER) AS day, n AS n_at_risk, k AS n_events,
       product(1 - k / n) OVER (PARTITION BY cohort_fy ORDER BY d) AS survival FROM r"""


# --- streams with corrections ------------------------------------------------------

def _rekeyed(table: str, id_col: str) -> str:
    """Current versions of an extract under the person keys loaded last."""
    return f"""(SELECT c.* REPLACE (k.key AS ppn) FROM {_current(table, id_col)} c JOIN (
  SELECT id, key FROM (SELECT {id_col} AS id, ppn AS key, ingested_at AS t, 0 AS sent FROM {table}
                       UNION ALL SELECT {id_col}, ppn, ingested_at, 1 FROM {table}_rekeyed)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, sent DESC) = 1) k ON k.id = c.{id_col})"""


_CORRECTED_PAIRS = " UNION ALL ".join(f"SELECT '{code}' AS outcome, ppn, y FROM ({pairs}) WHERE ppn IS NOT NULL" for code, pairs in (
    ("DV", dv_pairs(_rekeyed("victim_reports", "report_id"))),
    ("HS", hs_pairs(source=_rekeyed("homeless_support", "support_period_id"))),
    ("JJ_Adm", jj_pairs(source=_rekeyed("jj_admissions", "admission_id"))),
    ("Sus", sus_pairs(source=_rekeyed("school_suspensions", "suspension_id")))))

ALL_OUTCOMES_CORRECTED = f"""SELECT ppn, y AS fy_start, max(CAST(outcome = 'DV' AS INTEGER)) AS dv,
  max(CAST(outcome = 'HS' AS INTEGER)) AS hs, max(CAST(outcome = 'JJ_Adm' AS INTEGER)) AS jj,
  max(CAST(outcome = 'Sus' AS INTEGER)) AS sus FROM ({_CORRECTED_PAIRS}) GROUP BY 1, 2"""

CUSTODY_OVERDUE_ALERTS = """
WITH v AS (
  SELECT DISTINCT ON (admission_id, ingested_at) *, greatest(ingested_at, AdmissionDate + INTERVAL 90 DAY) AS s
  FROM jj_admissions
), open AS (
  SELECT * FROM (SELECT *, COALESCE((SELECT min(n.ingested_at) FROM v n WHERE n.admission_id = v.admission_id
                                     AND n.ingested_at > v.ingested_at), TIMESTAMP '9999-01-01') AS e FROM v)
  WHERE DischargeDate IS NULL AND AdmissionDate IS NOT NULL AND s < e
)
SELECT a.admission_id, a.s AS raised_at,
       nullif((SELECT min(b.e) FROM open b WHERE b.admission_id = a.admission_id AND b.e > a.s
               AND NOT EXISTS (FROM open c WHERE c.admission_id = b.admission_id AND c.s = b.e)), TIMESTAMP '9999-01-01') AS cleared_at,
       a.PPN AS ppn, a.centre_code
FROM open a WHERE a.s <= (SELECT max(ingested_at) FROM jj_admissions)
  AND NOT EXISTS (FROM open p WHERE p.admission_id = a.admission_id AND p.e = a.s)"""


# --- peaks ---------------------------------------------------------------------------

CUSTODY_PEAK_PER_CENTRE_FY = f"""
WITH s AS (SELECT centre_code, ppn, s, e FROM (SELECT centre_code, PPN AS ppn, AdmissionDate AS s, COALESCE(DischargeDate, AdmissionDate) AS e
           FROM {_current('jj_admissions', 'admission_id')}) WHERE ppn IS NOT NULL AND s IS NOT NULL AND e >= s),
instants AS (SELECT centre_code, s AS t FROM s UNION
       SELECT centre_code, CAST(make_date(y, 7, 1) AS TIMESTAMP) FROM (SELECT DISTINCT centre_code FROM s), ({CALENDAR}) WHERE y BETWEEN 2000 AND 2030),
n AS (SELECT i.centre_code, t, count(DISTINCT ppn) AS n FROM instants i JOIN s ON s.centre_code = i.centre_code AND t BETWEEN s.s AND s.e GROUP BY ALL)
SELECT centre_code, {_fy('t')} AS fy_start, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM n GROUP BY 1, 2"""

_OUTCOME_SETS = [(o, f"""SELECT y, COALESCE(k, []) AS k FROM (SELECT CAST(range AS INTEGER) AS y FROM range({lo}, 2019))
  LEFT JOIN (SELECT y, list(ppn) AS k FROM ({pairs}) WHERE ppn IS NOT NULL GROUP BY y) USING (y)""")
                 for o, lo, pairs in (("dv", 2010, dv_pairs()), ("hs", 2014, hs_pairs()), ("jj", 2010, jj_pairs()), ("sus", 2010, sus_pairs()))]
OUTCOME_COMBINATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS outcome_a, p.y AS fy_a, '{b}' AS outcome_b, q.y AS fy_b,
  CAST(len(list_distinct(p.k || q.k)) AS DOUBLE) AS n_either, CAST(len(list_intersect(p.k, q.k)) AS DOUBLE) AS n_both,
  CAST(len(p.k) - len(list_intersect(p.k, q.k)) AS DOUBLE) AS n_only_a
FROM ({x}) p, ({y}) q"""
    for (n, (a, x)), (m, (b, y)) in ((i, j) for i in enumerate(_OUTCOME_SETS) for j in enumerate(_OUTCOME_SETS)) if n < m)

# What the tests build their plain versions from: dated contacts with the services,
# and each new support period's month from July 2013 on.
SERVICE_CONTACTS = " UNION ".join(
    f"SELECT ppn, '{service}' AS service, date_diff('day', DATE '1970-01-01', CAST(s AS DATE)) AS day FROM ({rows}) WHERE ppn IS NOT NULL AND s IS NOT NULL"
    for service, rows in (
        ("dv", f"SELECT ppn, Event_Reported_date AS s FROM {_current('victim_reports', 'report_id')} WHERE Incident_Category = {DV}"),
        ("hs", hs_spells(_current("homeless_support", "support_period_id"))), ("jj", jj_spells(_current("jj_admissions", "admission_id"))),
        ("sus", sus_spells(_current("school_suspensions", "suspension_id")))))
NEW_SUPPORT_BY_MONTH = f"""SELECT agency_id, date_diff('month', DATE '2013-07-01', Initial_SP_Start) AS month
FROM {_current('homeless_support', 'support_period_id')} WHERE Initial_SP_Start >= DATE '2013-07-01' AND Initial_SP_Start < DATE '2020-07-01'"""
