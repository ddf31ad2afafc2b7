"""Reference SQL for the ranking and Qini jobs on the tenure baseline score,
in DuckDB's dialect, over views named like the raw tables.

Tests run each constant in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from churnlift.operators.reference_sql import CLEAN_CTES, _age

_SCORED = f"""{CLEAN_CTES},
scored AS (
  SELECT member_id, churn, outreach,
    (greatest(0, 365 - {_age('signup_date')}) / 365.0)::DOUBLE AS score
  FROM clean_labels
),
scored_split AS (SELECT s.split, c.* FROM scored c JOIN member_split s USING (member_id))"""


def _points(src: str, score: str, part: str = "") -> str:
    p = f"{part}, " if part else ""
    by = f"PARTITION BY {part} " if part else ""
    return f"""(
  SELECT {p}score, n, nt, nc, yt, yc, own_n, own_nt, own_nc, own_yt, own_yc FROM (
    SELECT {p}score,
      sum(n) OVER w AS n, sum(nt) OVER w AS nt, sum(nc) OVER w AS nc, sum(yt) OVER w AS yt, sum(yc) OVER w AS yc,
      n AS own_n, nt AS own_nt, nc AS own_nc, yt AS own_yt, yc AS own_yc
    FROM (
      SELECT {p}{score} AS score, count(*) AS n, sum(outreach) AS nt, sum(1 - outreach) AS nc,
        sum((1 - churn) * outreach) AS yt, sum((1 - churn) * (1 - outreach)) AS yc
      FROM {src} GROUP BY ALL
    )
    WINDOW w AS ({by}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  )
)"""


def _q(yt: str, yc: str, nt: str, nc: str) -> str:
    return f"(CASE WHEN ({nc}) = 0 THEN ({yt}) ELSE ({yt}) - ({yc}) * ({nt}) / ({nc}) END)::DOUBLE"


_QN = _q("yt", "yc", "nt", "nc")
_QP = _q("yt - own_yt", "yc - own_yc", "nt - own_nt", "nc - own_nc")


def _auc(src: str, part: str = "") -> str:
    p = f"{part}, " if part else ""
    g = f"GROUP BY {part}" if part else ""
    j = f"USING ({part})" if part else "ON true"
    return f"""(
  SELECT {p}m.members, (m.am - m.ar) / nullif(pf.ap - m.ar, 0) AS qini_auc,
    m.am AS area_model, m.ar AS area_random, pf.ap AS area_perfect
  FROM (
    SELECT {p}sum(own_n * ({_QN} + {_QP}) / 2.0) AS am, sum(own_n)::BIGINT AS members,
      sum(own_n) * {_q('sum(own_yt)', 'sum(own_yc)', 'sum(own_nt)', 'sum(own_nc)')} / 2.0 AS ar
    FROM {_points(src, 'score', part)} {g}
  ) m JOIN (
    SELECT {p}sum(own_n * ({_QN} + {_QP}) / 2.0) AS ap
    FROM {_points(src, '((1 - churn) * (2 * outreach - 1))::DOUBLE', part)} {g}
  ) pf {j}
)"""


PRIORITIZATION_LIST_SQL = f"""WITH {_SCORED}
SELECT member_id, score AS prioritization_score,
  row_number() OVER (ORDER BY score DESC, member_id) AS rank FROM scored"""

TOP_N_MEMBERS_SQL = f"SELECT * FROM ({PRIORITIZATION_LIST_SQL}) WHERE rank <= 1600"

CUMULATIVE_ARM_COUNTS_SQL = f"""WITH {_SCORED}
SELECT score, n::BIGINT AS n, nt::BIGINT AS nt, nc::BIGINT AS nc, yt::BIGINT AS yt, yc::BIGINT AS yc
FROM {_points('scored', 'score')}"""

QINI_CURVE_SQL = f"""WITH {_SCORED}
SELECT 0::BIGINT AS n, NULL::DOUBLE AS score, 0.0::DOUBLE AS qini
UNION ALL SELECT n::BIGINT, score, {_QN} FROM {_points('scored', 'score')}"""

QINI_REFERENCE_CURVES_SQL = f"""WITH {_SCORED}
SELECT 'random' AS curve, 0::BIGINT AS n, 0.0::DOUBLE AS value
UNION ALL SELECT 'random', count(*)::BIGINT,
  {_q('sum((1 - churn) * outreach)', 'sum((1 - churn) * (1 - outreach))', 'sum(outreach)', 'sum(1 - outreach)')}
  FROM scored
UNION ALL SELECT 'perfect', 0, 0.0
UNION ALL SELECT 'perfect', n::BIGINT, {_QN}
  FROM {_points('scored', '((1 - churn) * (2 * outreach - 1))::DOUBLE')}"""

QINI_AUC_SQL = f"""WITH {_SCORED}
SELECT qini_auc, area_model, area_random, area_perfect FROM {_auc('scored')}"""

TRAIN_TEST_GAP_SQL = f"""WITH {_SCORED}, per AS (SELECT split, members, qini_auc FROM {_auc('scored_split', 'split')})
SELECT * FROM per
UNION ALL SELECT 'gap', NULL::BIGINT,
  (SELECT qini_auc FROM per WHERE split = 'train') - (SELECT qini_auc FROM per WHERE split = 'test')"""

METRIC_REPORT_SINK_SQL = f"""WITH {_SCORED}
SELECT split, CASE WHEN qini_auc IS NULL THEN 'AUUC Score: nan'
  ELSE 'AUUC Score: ' || printf('%.3f', qini_auc) END AS line
FROM {_auc('scored_split', 'split')}"""

_GAIN = f"""(
  SELECT n, qini, qini - n * (SELECT {_QN} FROM {_points('scored', 'score')} ORDER BY n DESC LIMIT 1)
    / (SELECT count(*) FROM scored) AS gain
  FROM (SELECT 0 AS n, 0.0::DOUBLE AS qini UNION ALL SELECT n, {_QN} FROM {_points('scored', 'score')})
)"""

OUTREACH_SIZE_SQL = f"""WITH {_SCORED}
SELECT n::BIGINT AS outreach_size, gain, n / (SELECT count(*) FROM scored)::DOUBLE AS share
FROM {_GAIN} ORDER BY round(gain, 9) DESC, n LIMIT 1"""

OUTREACH_TARGETS_SQL = f"""WITH {_SCORED},
size AS (SELECT n FROM {_GAIN} ORDER BY round(gain, 9) DESC, n LIMIT 1),
ranked AS (
  SELECT member_id, score AS prioritization_score,
    row_number() OVER (ORDER BY score DESC, member_id) AS rank FROM scored
)
SELECT * FROM ranked WHERE rank <= (SELECT n FROM size)"""


def _uplift_at_k(by_group: bool) -> str:
    part = "PARTITION BY outreach " if by_group else ""
    limit = "floor(0.3 * count(*) OVER (PARTITION BY outreach))" if by_group else "floor(0.3 * count(*) OVER ())"
    return f"""WITH {_SCORED},
r AS (
  SELECT outreach, churn,
    row_number() OVER ({part}ORDER BY score DESC, member_id, outreach, churn) AS rk, {limit} AS lim
  FROM scored
),
top AS (SELECT * FROM r WHERE rk <= lim)
SELECT 0.3::DOUBLE AS k, count(*)::BIGINT AS n, count_if(outreach = 1)::BIGINT AS nt,
  count_if(outreach = 0)::BIGINT AS nc,
  CASE WHEN count_if(outreach = 1) > 0 AND count_if(outreach = 0) > 0 THEN
    sum(CASE WHEN outreach = 1 THEN 1 - churn ELSE 0 END) / count_if(outreach = 1)
    - sum(CASE WHEN outreach = 0 THEN 1 - churn ELSE 0 END) / count_if(outreach = 0) END::DOUBLE AS uplift
FROM top"""


UPLIFT_AT_K_SQL = _uplift_at_k(False)
UPLIFT_AT_K_BY_GROUP_SQL = _uplift_at_k(True)

ARM_RETENTION_SUMMARY_SQL = f"""WITH {_SCORED}
SELECT split, outreach, count(*)::BIGINT AS members, count_if(churn = 0)::BIGINT AS retained,
  count_if(churn = 0) / count(*)::DOUBLE AS retention_rate
FROM scored_split GROUP BY split, outreach"""

RANKED_CSV_SINK_SQL = f"""WITH {_SCORED}
SELECT split, member_id, score AS prioritization_score,
  row_number() OVER (PARTITION BY split ORDER BY score DESC, member_id) AS rank FROM scored_split"""

SORT_EVENTS_SQL = f"""WITH {CLEAN_CTES}
SELECT row_number() OVER (ORDER BY member_id, ts) AS position, member_id, ts AS "timestamp" FROM clean_app"""
