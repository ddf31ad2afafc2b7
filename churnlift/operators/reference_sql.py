"""Reference SQL for the cleaning and feature jobs, in DuckDB's dialect.

Each ``*_SQL`` constant states, independently of the Spark code, what one job
returns, over views named like the raw tables. Tests run it in DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

_TITLES = (
    "'Healthy eating guide', 'Mediterranean diet', 'Restorative sleep tips', 'Aerobic exercise', "
    "'Cardiometabolic health', 'Weight management', 'Stress reduction', 'Sleep hygiene', "
    "'HbA1c targets', 'Cardio workouts', 'High-fiber meals', 'Cholesterol friendly foods', "
    "'Hypertension basics', 'Meditation guide', 'Exercise routines', 'Diabetes management', "
    "'Lowering blood pressure', 'Strength training basics'"
)


def _time(c: str) -> str:
    return (
        f"(CASE WHEN length({c}) = 19 AND regexp_full_match({c}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _date(c: str) -> str:
    return (
        f"(CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d') END)"
    )


def _age(c: str) -> str:
    return f"date_sub('day', {c}, TIMESTAMP '2025-07-16 00:00:00')"


# Clean tables, shared by the queries below.
CLEAN_CTES = f"""
clean_labels AS (
  SELECT member_id, {_date('signup_date')} AS signup_date, churn, outreach
  FROM churn_labels
  WHERE member_id IS NOT NULL AND signup_date IS NOT NULL AND churn IS NOT NULL AND outreach IS NOT NULL
    AND {_date('signup_date')} IS NOT NULL AND churn IN (0, 1) AND outreach IN (0, 1)
),
clean_claims AS (
  SELECT member_id, icd_code, {_date('diagnosis_date')} AS diagnosis_date
  FROM claims
  WHERE member_id IS NOT NULL AND icd_code IS NOT NULL AND {_date('diagnosis_date')} IS NOT NULL
),
clean_web AS (
  SELECT member_id, {_time('"timestamp"')} AS ts, title
  FROM web_visits
  WHERE member_id IS NOT NULL AND title IN ({_TITLES}) AND {_time('"timestamp"')} IS NOT NULL
),
clean_app AS (
  SELECT member_id, {_time('"timestamp"')} AS ts
  FROM app_usage
  WHERE member_id IS NOT NULL AND {_time('"timestamp"')} IS NOT NULL
)"""


def _spans(src: str, ts: str, p: str) -> str:
    return (
        f"SELECT member_id, count(*)::BIGINT AS {p}_count, {_age(f'min({ts})')}::BIGINT AS first_{p}_dt, "
        f"{_age(f'max({ts})')}::BIGINT AS last_{p}_dt FROM {src} GROUP BY member_id"
    )


CLAIMS_FEATURES_SQL = f"WITH {CLEAN_CTES} {_spans('clean_claims', 'diagnosis_date', 'dx')}"
WEB_VISIT_FEATURES_SQL = f"WITH {CLEAN_CTES} {_spans('clean_web', 'ts', 'wv')}"
APP_USAGE_FEATURES_SQL = f"WITH {CLEAN_CTES} {_spans('clean_app', 'ts', 'au')}"

SIGNUP_TENURE_SQL = f"""WITH {CLEAN_CTES}
SELECT member_id, churn, outreach, {_age('signup_date')}::BIGINT AS signup_date_dt FROM clean_labels"""


def _matrix(claims_src: str, filled: bool) -> str:
    def age(c: str) -> str:
        return f"coalesce({c}::DOUBLE, 100000.0) AS {c}" if filled else f"{c}"

    def cnt(c: str) -> str:
        return f"coalesce({c}, 0)::BIGINT AS {c}" if filled else f"{c}"

    return f"""WITH {CLEAN_CTES},
dx AS ({_spans(claims_src, 'diagnosis_date', 'dx')}),
wv AS ({_spans('clean_web', 'ts', 'wv')}),
au AS ({_spans('clean_app', 'ts', 'au')})
SELECT l.member_id, l.churn, l.outreach, {_age('l.signup_date')}::BIGINT AS signup_date_dt,
  {cnt('dx_count')}, {age('first_dx_dt')}, {age('last_dx_dt')},
  {cnt('wv_count')}, {age('first_wv_dt')}, {age('last_wv_dt')},
  {cnt('au_count')}, {age('first_au_dt')}, {age('last_au_dt')}
FROM clean_labels l
LEFT JOIN dx USING (member_id) LEFT JOIN wv USING (member_id) LEFT JOIN au USING (member_id)"""


MEMBER_FEATURE_MATRIX_SQL = _matrix("clean_claims", True)
FEATURE_MATRIX_UNFILLED_SQL = _matrix("clean_claims", False)
FEATURE_MATRIX_BRIEF_CODES_SQL = _matrix(
    "(SELECT * FROM clean_claims WHERE icd_code IN ('E11.9', 'I10', 'Z71.3'))", True
).replace("WITH ", "WITH ", 1)

SPLIT_FEATURE_MATRICES_SQL = f"""SELECT s.split, m.* FROM ({MEMBER_FEATURE_MATRIX_SQL}) m
JOIN member_split s USING (member_id)"""

EVENT_SPAN_BY_MEMBER_CODE_SQL = f"""WITH {CLEAN_CTES}
SELECT member_id, icd_code, count(*)::BIGINT AS dx_count,
  {_age('min(diagnosis_date)')}::BIGINT AS first_dx_dt, {_age('max(diagnosis_date)')}::BIGINT AS last_dx_dt
FROM clean_claims GROUP BY member_id, icd_code"""

CLAIMS_CODE_FILTER_SQL = f"""WITH {CLEAN_CTES}
SELECT member_id, icd_code, diagnosis_date FROM clean_claims WHERE icd_code IN ('E11.9', 'I10', 'Z71.3')"""

INGEST_CHURN_LABELS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean_labels"
INGEST_CLAIMS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean_claims"
INGEST_WEB_VISITS_SQL = f'WITH {CLEAN_CTES} SELECT member_id, ts AS "timestamp", title FROM clean_web'
INGEST_APP_USAGE_SQL = f'WITH {CLEAN_CTES} SELECT member_id, ts AS "timestamp" FROM clean_app'

TIME_WINDOW_FILTER_SQL = f"""WITH {CLEAN_CTES},
ev AS (
  SELECT 'claims' AS source, member_id, diagnosis_date AS event_time FROM clean_claims
  UNION ALL SELECT 'web_visits', member_id, ts FROM clean_web
  UNION ALL SELECT 'app_usage', member_id, ts FROM clean_app
)
SELECT * FROM ev
WHERE event_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'"""

_PROFILED = {
    "churn_labels": (("member_id", True), ("signup_date", False), ("churn", True), ("outreach", True)),
    "member_split": (("member_id", True), ("split", False)),
    "claims": (("member_id", True), ("icd_code", False), ("diagnosis_date", False)),
    "web_visits": (("member_id", True), ("url", False), ("title", False), ("description", False),
                   ("timestamp", False)),
    "app_usage": (("member_id", True), ("event_type", False), ("timestamp", False)),
}


def _profile_sql() -> str:
    parts = []
    for table, cols in _PROFILED.items():
        for c, _numeric in cols:
            q = f'"{c}"'
            parts.append(
                f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*)::BIGINT AS \"rows\", "
                f"count_if({q} IS NULL)::BIGINT AS nulls, count(DISTINCT {q})::BIGINT AS \"distinct\", "
                f"min({q})::VARCHAR AS min_value, max({q})::VARCHAR AS max_value FROM {table}"
            )
    host = "CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^/]*)', 1) END"
    parts.append(
        "SELECT 'web_visits', 'url_host', count(*)::BIGINT, count_if(h IS NULL)::BIGINT, "
        "count(DISTINCT h)::BIGINT, min(h), max(h) "
        f"FROM (SELECT {host} AS h FROM web_visits)"
    )
    return "\nUNION ALL ".join(parts)


SOURCE_PROFILE_SQL = _profile_sql()

TITLE_PROFILE_SQL = f"""SELECT title, count(*)::BIGINT AS visits, count(DISTINCT member_id)::BIGINT AS members,
  coalesce(title IN ({_TITLES}), false) AS kept
FROM web_visits GROUP BY title"""

DUPLICATE_MEMBER_AUDIT_SQL = """SELECT member_id, count(*)::BIGINT AS "rows",
  count(DISTINCT (signup_date, churn, outreach))::BIGINT AS distinct_rows,
  count(DISTINCT (signup_date, churn, outreach)) > 1 AS conflicting
FROM churn_labels GROUP BY member_id HAVING count(*) >= 2"""

ORPHAN_EVENT_AUDIT_SQL = f"""WITH {CLEAN_CTES},
ev AS (
  SELECT 'claims' AS t, member_id FROM clean_claims
  UNION ALL SELECT 'web_visits', member_id FROM clean_web
  UNION ALL SELECT 'app_usage', member_id FROM clean_app
),
tabs AS (SELECT * FROM (VALUES ('claims'), ('web_visits'), ('app_usage')) v(t))
SELECT tabs.t AS "table", count(o.member_id)::BIGINT AS orphan_rows,
  count(DISTINCT o.member_id)::BIGINT AS orphan_members
FROM tabs LEFT JOIN (
  SELECT * FROM ev WHERE member_id NOT IN (SELECT member_id FROM clean_labels)
) o ON o.t = tabs.t
GROUP BY tabs.t"""

POST_CUTOFF_EVENTS_SQL = f"""WITH {CLEAN_CTES},
ev AS (
  SELECT 'claims' AS t, member_id, diagnosis_date AS ts FROM clean_claims
  UNION ALL SELECT 'web_visits', member_id, ts FROM clean_web
  UNION ALL SELECT 'app_usage', member_id, ts FROM clean_app
),
tabs AS (SELECT * FROM (VALUES ('claims'), ('web_visits'), ('app_usage')) v(t))
SELECT tabs.t AS "table", count(e.member_id)::BIGINT AS "rows",
  count(DISTINCT e.member_id)::BIGINT AS members, max(e.ts) AS last_time
FROM tabs LEFT JOIN (SELECT * FROM ev WHERE ts >= TIMESTAMP '2025-07-16 00:00:00') e ON e.t = tabs.t
GROUP BY tabs.t"""


def _audit(table: str, null_cols: list[str], invalid: str, ts: str | None) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in null_cols)
    window = ""
    if ts is not None:
        window = (
            f"WHEN {ts} < TIMESTAMP '2025-01-01 00:00:00' THEN 'early' "
            f"WHEN {ts} > TIMESTAMP '2025-06-30 23:59:59' THEN 'late' "
        )
    reason = f"CASE WHEN {nulls} THEN 'null' WHEN {invalid} THEN 'invalid' {window}END"
    return (
        f"SELECT '{table}' AS \"table\", count(*)::BIGINT AS rows_read, "
        "count_if(r = 'null')::BIGINT AS dropped_null, count_if(r = 'invalid')::BIGINT AS dropped_invalid, "
        "count_if(r = 'early')::BIGINT AS dropped_early, count_if(r = 'late')::BIGINT AS dropped_late, "
        f"count_if(r IS NULL)::BIGINT AS rows_kept FROM (SELECT {reason} AS r FROM {table})"
    )


DROPPED_ROW_AUDIT_SQL = "\nUNION ALL ".join([
    _audit("churn_labels", ["member_id", "signup_date", "churn", "outreach"],
           f"{_date('signup_date')} IS NULL OR churn NOT IN (0, 1) OR outreach NOT IN (0, 1)", None),
    _audit("claims", ["member_id", "icd_code", "diagnosis_date"], f"{_date('diagnosis_date')} IS NULL",
           _date("diagnosis_date")),
    _audit("web_visits", ["member_id", "title", '"timestamp"'],
           f"title NOT IN ({_TITLES}) OR {_time('timestamp')} IS NULL", _time('"timestamp"')),
    _audit("app_usage", ["member_id", '"timestamp"'], f"{_time('timestamp')} IS NULL", _time('"timestamp"')),
])

UNPARSEABLE_TIME_QUARANTINE_SQL = f"""
SELECT 'churn_labels' AS source, member_id, signup_date AS raw_value FROM churn_labels
  WHERE signup_date IS NOT NULL AND {_date('signup_date')} IS NULL
UNION ALL SELECT 'claims', member_id, diagnosis_date FROM claims
  WHERE diagnosis_date IS NOT NULL AND {_date('diagnosis_date')} IS NULL
UNION ALL SELECT 'web_visits', member_id, "timestamp" FROM web_visits
  WHERE "timestamp" IS NOT NULL AND {_time('"timestamp"')} IS NULL
UNION ALL SELECT 'app_usage', member_id, "timestamp" FROM app_usage
  WHERE "timestamp" IS NOT NULL AND {_time('"timestamp"')} IS NULL"""

LABEL_DOMAIN_CHECK_SQL = """SELECT member_id, churn, outreach FROM churn_labels
WHERE (churn IS NOT NULL AND churn NOT IN (0, 1)) OR (outreach IS NOT NULL AND outreach NOT IN (0, 1))"""

FOLDER_LOAD_SQL = f"""WITH {CLEAN_CTES}
SELECT 'churn_labels' AS "table", (SELECT count(*) FROM churn_labels)::BIGINT AS rows_read,
  (SELECT count(*) FROM clean_labels)::BIGINT AS rows_kept
UNION ALL SELECT 'member_split', (SELECT count(*) FROM member_split), (SELECT count(*) FROM member_split)
UNION ALL SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM clean_claims)
UNION ALL SELECT 'web_visits', (SELECT count(*) FROM web_visits), (SELECT count(*) FROM clean_web)
UNION ALL SELECT 'app_usage', (SELECT count(*) FROM app_usage), (SELECT count(*) FROM clean_app)"""
