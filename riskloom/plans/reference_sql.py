"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement is an independent, straightforward formulation of a job's
result over the raw tables registered as views under their names. The test
suite runs it with DuckDB and compares it with the Spark job. Statements are
either ``sql/<name>.sql`` files or composed below from shared fragments
(distinct payments, the schedule, month-end snapshots and 12-month labels).
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")
AS_OF = "DATE '2024-12-31'"


def _snapshots(max_mob: int | None) -> str:
    """CTEs ending in ``snaps``: one row per loan and month end with dpd, bucket, overdue and balance."""
    top = 400 if max_mob is None else max_mob + 1  # no cap: more months than any loan has been on book
    return f"""
pay AS (
  SELECT DISTINCT payment_id, loan_id, CAST(paid_at AS DATE) AS paid_date, amount_cents FROM payments
), sched AS (
  SELECT loan_id, term, due_date, due_cents,
         sum(due_cents) OVER (PARTITION BY loan_id ORDER BY due_date, term
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due
  FROM installments
), grid AS (
  SELECT l.loan_id, l.app_id, l.product_code, l.open_date, t.mob::INT AS mob,
         last_day(CAST(date_trunc('month', l.open_date) AS DATE) + to_months(t.mob::INT))::DATE AS s
  FROM loans l, range(0, {top}) t(mob)
  WHERE last_day(CAST(date_trunc('month', l.open_date) AS DATE) + to_months(t.mob::INT)) <= {AS_OF}
), paid AS (
  SELECT g.loan_id, g.app_id, g.product_code, g.open_date, g.s, g.mob, coalesce(sum(p.amount_cents), 0) AS paid
  FROM grid g LEFT JOIN pay p ON p.loan_id = g.loan_id AND p.paid_date <= g.s
  GROUP BY ALL
), pos AS (
  SELECT pa.*,
         (SELECT min(i.due_date) FROM sched i
           WHERE i.loan_id = pa.loan_id AND i.cum_due > pa.paid AND i.due_date < pa.s) AS oldest,
         (SELECT coalesce(sum(i.due_cents), 0) FROM sched i
           WHERE i.loan_id = pa.loan_id AND i.due_date < pa.s) AS due_before,
         (SELECT coalesce(sum(i.due_cents), 0) FROM sched i WHERE i.loan_id = pa.loan_id) AS total_due
  FROM paid pa
), snaps AS (
  SELECT loan_id, app_id, product_code, open_date, s AS snapshot_date, mob,
         coalesce(date_diff('day', oldest, s), 0)::INT AS dpd,
         CASE WHEN oldest IS NULL THEN 0
              WHEN date_diff('day', oldest, s) <= 30 THEN 1
              WHEN date_diff('day', oldest, s) <= 60 THEN 2
              WHEN date_diff('day', oldest, s) <= 90 THEN 3 ELSE 4 END AS bucket,
         greatest(due_before - paid, 0)::BIGINT AS overdue_cents,
         greatest(total_due - paid, 0)::BIGINT AS balance_cents
  FROM pos
)"""


_LABELS = f"""
labels AS (
  SELECT l.loan_id, l.app_id, l.open_date, max(s.dpd)::INT AS worst_dpd,
         CASE WHEN last_day(CAST(date_trunc('month', l.open_date) AS DATE) + INTERVAL 12 MONTH) > {AS_OF}
                THEN 'immature'
              WHEN max(s.dpd) > 90 THEN 'bad'
              WHEN max(s.dpd) <= 60 THEN 'good'
              ELSE 'indeterminate' END AS label
  FROM loans l LEFT JOIN snaps s ON s.loan_id = l.loan_id
  GROUP BY l.loan_id, l.app_id, l.open_date
), apps AS (
  SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1
), labelled AS (
  SELECT a.*, CASE lb.label WHEN 'bad' THEN 1 ELSE 0 END AS bad
  FROM apps a JOIN labels lb ON lb.app_id = a.app_id
  WHERE a.decision = 'approve' AND lb.label IN ('bad', 'good')
), scored AS (
  SELECT app_id, customer_id, submitted_at, upper(trim(product_code)) AS product_code, bureau_score, bad
  FROM labelled WHERE bureau_score IS NOT NULL AND bureau_score <> 0
)"""


LABEL_PERFORMANCE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()}
SELECT loan_id, app_id, open_date, worst_dpd, label,
       CASE label WHEN 'bad' THEN 1 WHEN 'good' THEN 0 END AS bad
FROM labels
"""

ROLL_RATES = f"""
WITH {_snapshots(36)}, pairs AS (
  SELECT a.bucket AS from_bucket, b.bucket AS to_bucket, a.balance_cents
  FROM snaps a JOIN snaps b ON b.loan_id = a.loan_id AND b.mob = a.mob + 1
), cells AS (
  SELECT from_bucket, to_bucket, count(*) AS n, sum(balance_cents)::BIGINT AS balance_cents
  FROM pairs GROUP BY ALL
)
SELECT from_bucket::INT AS from_bucket, to_bucket::INT AS to_bucket, n, balance_cents,
       n / sum(n) OVER (PARTITION BY from_bucket) AS rate,
       CASE WHEN sum(balance_cents) OVER (PARTITION BY from_bucket) <> 0
            THEN balance_cents / sum(balance_cents) OVER (PARTITION BY from_bucket) END AS balance_rate
FROM cells
"""

VINTAGE = f"""
WITH {_snapshots(36)}, run AS (
  SELECT loan_id, product_code, CAST(date_trunc('month', open_date) AS DATE) AS open_month, mob,
         max(dpd) OVER (PARTITION BY loan_id ORDER BY mob
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS worst
  FROM snaps
)
SELECT open_month, product_code, mob, count(*) AS loans,
       avg(CASE WHEN worst > 30 THEN 1.0 ELSE 0.0 END) AS ever30,
       avg(CASE WHEN worst > 60 THEN 1.0 ELSE 0.0 END) AS ever60,
       avg(CASE WHEN worst > 90 THEN 1.0 ELSE 0.0 END) AS ever90
FROM run GROUP BY ALL
"""

BAD_GOOD_SEPARATION = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
grp AS (SELECT product_code AS g, bureau_score AS s, bad FROM scored
        UNION ALL SELECT 'ALL', bureau_score, bad FROM scored),
dist AS (SELECT g, s, sum(bad) AS b, sum(1 - bad) AS gd FROM grp GROUP BY g, s),
cum AS (
  SELECT g, s, sum(b) OVER w AS cb, sum(gd) OVER w AS cg,
         sum(b) OVER (PARTITION BY g) AS tb, sum(gd) OVER (PARTITION BY g) AS tg
  FROM dist WINDOW w AS (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), gap AS (
  SELECT g, s, tb, tg, CASE WHEN tb > 0 AND tg > 0 THEN abs(cb / tb - cg / tg) END AS gap FROM cum
), best AS (SELECT g, max(gap) AS ks FROM gap GROUP BY g)
SELECT gap.g AS product_code, (gap.tb + gap.tg)::BIGINT AS n, gap.tb::BIGINT AS bads, best.ks AS ks,
       min(CASE WHEN gap.gap >= best.ks - 1e-12 THEN gap.s END)::INT AS at_score
FROM gap JOIN best ON best.g = gap.g
GROUP BY gap.g, gap.tb, gap.tg, best.ks
"""

ROC_AUC = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
grp AS (SELECT product_code AS g, bureau_score AS s, bad FROM scored
        UNION ALL SELECT 'ALL', bureau_score, bad FROM scored),
dist AS (SELECT g, s, sum(bad) AS b, sum(1 - bad) AS gd FROM grp GROUP BY g, s),
terms AS (
  SELECT g, b, gd,
         b * (sum(gd) OVER (PARTITION BY g) - sum(gd) OVER (PARTITION BY g ORDER BY s
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 0.5 * gd) AS t
  FROM dist
), agg AS (SELECT g, sum(b) AS bads, sum(gd) AS goods, sum(t) AS pairs FROM terms GROUP BY g)
SELECT g AS product_code, (bads + goods)::BIGINT AS n, bads::BIGINT AS bads,
       CASE WHEN bads > 0 AND goods > 0 THEN pairs / (bads * goods) END AS auc,
       CASE WHEN bads > 0 AND goods > 0 THEN 2 * pairs / (bads * goods) - 1 END AS gini
FROM agg
"""

CUTOFF_TABLE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
cuts AS (SELECT c::INT AS cutoff FROM range(500, 776, 25) t(c)),
cells AS (
  SELECT c.cutoff, count(*) AS total,
         sum(CASE WHEN s.bureau_score >= c.cutoff THEN 1 ELSE 0 END) AS approved,
         sum(CASE WHEN s.bureau_score < c.cutoff AND s.bad = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN s.bureau_score < c.cutoff AND s.bad = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN s.bureau_score >= c.cutoff AND s.bad = 1 THEN 1 ELSE 0 END) AS fn,
         sum(CASE WHEN s.bureau_score >= c.cutoff AND s.bad = 0 THEN 1 ELSE 0 END) AS tn
  FROM cuts c, scored s GROUP BY c.cutoff
)
SELECT cutoff, approved::BIGINT AS approved, approved / total AS approval_rate,
       CASE WHEN approved > 0 THEN fn / approved END AS approved_bad_rate,
       tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       (1.0 * tn - 5.0 * fn) AS profit
FROM cells
"""

SWAP_SET = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
events AS (
  SELECT DISTINCT event_id, customer_id, event_type, greatest(event_at, reported_at) AS known_at FROM bureau_events
), inq AS (
  SELECT s.app_id, count(e.event_id) AS n
  FROM scored s LEFT JOIN events e
    ON e.customer_id = s.customer_id AND e.event_type = 'inquiry'
   AND e.known_at < s.submitted_at AND e.known_at >= s.submitted_at - INTERVAL 365 DAY
  GROUP BY s.app_id
), cells AS (
  SELECT CASE WHEN s.bureau_score >= 620 THEN 'approve' ELSE 'decline' END AS old,
         CASE WHEN s.bureau_score - 15 * i.n >= 600 THEN 'approve' ELSE 'decline' END AS new, s.bad
  FROM scored s JOIN inq i ON i.app_id = s.app_id
)
SELECT coalesce(old, 'all') AS old, coalesce(new, 'all') AS new, count(*) AS n, sum(bad)::BIGINT AS bads,
       sum(bad) / count(*) AS bad_rate
FROM cells GROUP BY CUBE (old, new)
"""

DEDUPE_APPLICATIONS = """
WITH apps AS (
  SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1
), nxt AS (
  SELECT app_id, customer_id, product_code, submitted_at, decision, amount,
         lead(submitted_at) OVER (PARTITION BY customer_id, upper(trim(product_code))
                                  ORDER BY submitted_at, app_id) AS next_at
  FROM apps
)
SELECT app_id, customer_id, product_code, submitted_at, decision, amount
FROM nxt WHERE next_at IS NULL OR next_at > submitted_at + INTERVAL 30 DAY
"""

JOIN_AS_OF = """
WITH apps AS (
  SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1
), events AS (
  SELECT DISTINCT event_id, customer_id, event_type, event_at, days_late,
         greatest(event_at, reported_at) AS known_at FROM bureau_events
), hits AS (
  SELECT a.app_id, a.customer_id, e.event_id, e.event_type, e.event_at, e.days_late,
         row_number() OVER (PARTITION BY a.app_id ORDER BY e.known_at DESC, e.event_id DESC) AS rn
  FROM apps a LEFT JOIN events e ON e.customer_id = a.customer_id AND e.known_at < a.submitted_at
)
SELECT app_id, customer_id, event_id, event_type, event_at, days_late FROM hits WHERE rn = 1
"""

LOOKBACK_FEATURES = """
WITH apps AS (
  SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1
), events AS (
  SELECT DISTINCT event_id, customer_id, event_type, days_late, amount,
         nullif(upper(trim(lender)), '') AS lender, greatest(event_at, reported_at) AS known_at
  FROM bureau_events
), pairs AS (
  SELECT a.app_id, a.submitted_at, e.*,
         date_diff('microsecond', e.known_at, a.submitted_at) AS age_us
  FROM apps a LEFT JOIN events e ON e.customer_id = a.customer_id AND e.known_at < a.submitted_at
), agg AS (
  SELECT app_id,
    count(*) FILTER (WHERE event_type = 'inquiry' AND age_us <= 30 * 86400e6) AS inq_30,
    count(*) FILTER (WHERE event_type = 'inquiry' AND age_us <= 90 * 86400e6) AS inq_90,
    count(*) FILTER (WHERE event_type = 'inquiry' AND age_us <= 365 * 86400e6) AS inq_365,
    count(*) FILTER (WHERE event_type = 'inquiry' AND age_us <= 730 * 86400e6) AS inq_730,
    count(*) FILTER (WHERE event_type = 'delinquency' AND age_us <= 30 * 86400e6) AS dlq_30,
    count(*) FILTER (WHERE event_type = 'delinquency' AND age_us <= 90 * 86400e6) AS dlq_90,
    count(*) FILTER (WHERE event_type = 'delinquency' AND age_us <= 365 * 86400e6) AS dlq_365,
    count(*) FILTER (WHERE event_type = 'delinquency' AND age_us <= 730 * 86400e6) AS dlq_730,
    max(days_late) FILTER (WHERE event_type = 'delinquency' AND age_us <= 365 * 86400e6) AS max_late_365,
    max(days_late) FILTER (WHERE event_type = 'delinquency' AND age_us <= 730 * 86400e6) AS max_late_730,
    coalesce(sum(amount) FILTER (WHERE event_type = 'account_opened' AND age_us <= 365 * 86400e6), 0)
      AS amt_365,
    count(DISTINCT lender) FILTER (WHERE age_us <= 365 * 86400e6) AS lenders_365,
    floor(min(age_us) FILTER (WHERE event_type = 'delinquency') / 86400e6)::INT AS days_since_dlq
  FROM pairs GROUP BY app_id
)
SELECT app_id, inq_30, inq_90, inq_365, inq_730, dlq_30, dlq_90, dlq_365, dlq_730,
       max_late_365::INT AS max_late_365, max_late_730::INT AS max_late_730, amt_365::DOUBLE AS amt_365,
       lenders_365, days_since_dlq,
       CASE WHEN inq_365 > 0 THEN inq_30 / inq_365 END AS ratio_inq
FROM agg
"""

PROMISE_KEPT_RATE = f"""
WITH pay AS (
  SELECT loan_id, CAST(paid_at AS DATE) AS paid_date, sum(amount_cents) AS amt
  FROM (SELECT DISTINCT payment_id, loan_id, paid_at, amount_cents FROM payments) GROUP BY ALL
), promises AS (
  SELECT action_id, loan_id, agent_id, action_at, CAST(action_at AS DATE) AS action_date, promise_date,
         coalesce(promise_cents, 0) AS promise_cents
  FROM collection_actions
  WHERE outcome = 'promise' AND promise_date IS NOT NULL AND promise_date <= {AS_OF}
), outcome AS (
  SELECT p.action_id, p.agent_id, p.action_at, p.promise_cents, coalesce(sum(y.amt), 0) AS paid
  FROM promises p LEFT JOIN pay y
    ON y.loan_id = p.loan_id AND y.paid_date >= p.action_date AND y.paid_date <= p.promise_date
  GROUP BY ALL
)
SELECT agent_id, CAST(date_trunc('month', action_at) AS DATE) AS month, count(*) AS promises,
       sum(CASE WHEN paid >= promise_cents THEN 1 ELSE 0 END)::BIGINT AS kept,
       avg(CASE WHEN paid >= promise_cents THEN 1.0 ELSE 0.0 END) AS kept_rate,
       sum(promise_cents)::BIGINT AS promised_cents, sum(least(paid, promise_cents))::BIGINT AS paid_cents
FROM outcome GROUP BY ALL
"""

CONTACT_EFFECTIVENESS = """
WITH pays AS (
  SELECT DISTINCT payment_id, loan_id, paid_at FROM payments WHERE status = 'posted' AND amount_cents > 0
), acts AS (
  SELECT a.action_id, a.loan_id, a.agent_id, a.action_type, coalesce(a.outcome, 'unknown') AS outcome,
         EXISTS (SELECT 1 FROM pays p WHERE p.loan_id = a.loan_id AND p.paid_at > a.action_at
                   AND p.paid_at <= a.action_at + INTERVAL 7 DAY) AS followed
  FROM collection_actions a
)
SELECT action_type, outcome, count(*) AS actions, count(DISTINCT loan_id) AS loans,
       avg(CASE WHEN followed THEN 1.0 ELSE 0.0 END) AS paid_share,
       avg(CASE WHEN agent_id = 1 THEN 1.0 ELSE 0.0 END) AS hot_agent_share
FROM acts GROUP BY ALL
"""

INGEST_BUREAU_EVENTS = """
SELECT DISTINCT event_id, customer_id, event_at, greatest(event_at, reported_at) AS known_at, event_type,
       nullif(upper(trim(lender)), '') AS lender, amount, days_late, source
FROM bureau_events
"""


COLLECTION_QUEUE = f"""
WITH pay AS (
  SELECT DISTINCT payment_id, loan_id, CAST(paid_at AS DATE) AS paid_date, amount_cents FROM payments
), sched AS (
  SELECT loan_id, due_date, due_cents,
         sum(due_cents) OVER (PARTITION BY loan_id ORDER BY due_date, term
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due
  FROM installments
), paid AS (
  SELECT l.loan_id, coalesce(sum(p.amount_cents), 0) AS paid
  FROM loans l LEFT JOIN pay p ON p.loan_id = l.loan_id AND p.paid_date <= {AS_OF}
  WHERE l.open_date <= {AS_OF} GROUP BY l.loan_id
), pos AS (
  SELECT pa.loan_id, pa.paid,
         (SELECT min(i.due_date) FROM sched i
           WHERE i.loan_id = pa.loan_id AND i.cum_due > pa.paid AND i.due_date < {AS_OF}) AS oldest,
         (SELECT coalesce(sum(i.due_cents), 0) FROM sched i WHERE i.loan_id = pa.loan_id) AS total_due
  FROM paid pa
), od AS (
  SELECT loan_id, date_diff('day', oldest, {AS_OF})::INT AS dpd,
         greatest(total_due - paid, 0)::BIGINT AS balance_cents
  FROM pos WHERE oldest IS NOT NULL
), q AS (
  SELECT CASE WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 WHEN dpd <= 90 THEN 3 ELSE 4 END AS bucket,
         loan_id, dpd, balance_cents, least(1.0, dpd / 120.0) * balance_cents AS priority
  FROM od
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY priority DESC, loan_id) AS rank FROM q
)
SELECT bucket, rank::INT AS rank, loan_id, dpd, balance_cents, priority FROM r WHERE rank <= 500
"""

PORTFOLIO_SUMMARY = f"""
WITH {_snapshots(None)}
SELECT snapshot_date, product_code, count(*) AS loans,
       sum(CASE WHEN mob = 0 THEN 1 ELSE 0 END)::BIGINT AS new_loans,
       sum(balance_cents)::BIGINT AS balance_cents, sum(overdue_cents)::BIGINT AS overdue_cents,
       sum(CASE WHEN bucket = 1 THEN balance_cents ELSE 0 END) / sum(balance_cents) AS bucket_1_share,
       sum(CASE WHEN bucket = 2 THEN balance_cents ELSE 0 END) / sum(balance_cents) AS bucket_2_share,
       sum(CASE WHEN bucket = 3 THEN balance_cents ELSE 0 END) / sum(balance_cents) AS bucket_3_share,
       sum(CASE WHEN bucket = 4 THEN balance_cents ELSE 0 END) / sum(balance_cents) AS bucket_4_share
FROM snaps WHERE balance_cents > 0 GROUP BY ALL
"""

COLLECTION_LABELS = f"""
WITH {_snapshots(None)}
SELECT a.loan_id, a.snapshot_date, a.bucket, b.bucket AS bucket_after,
       CASE WHEN b.loan_id IS NULL THEN NULL WHEN b.dpd = 0 THEN 'cured'
            WHEN b.bucket < a.bucket THEN 'improved' WHEN b.bucket = a.bucket THEN 'unchanged'
            ELSE 'worse' END AS outcome,
       b.loan_id IS NOT NULL AS observed
FROM snaps a LEFT JOIN snaps b ON b.loan_id = a.loan_id AND b.mob = a.mob + 3
WHERE a.dpd > 0
"""

BEHAVIOUR_FEATURES = f"""
WITH {_snapshots(36)}, f AS (
  SELECT a.loan_id, a.snapshot_date, a.mob,
         (SELECT max(b.dpd) FROM snaps b WHERE b.loan_id = a.loan_id AND b.mob BETWEEN a.mob - 2 AND a.mob) AS w3,
         (SELECT max(b.dpd) FROM snaps b WHERE b.loan_id = a.loan_id AND b.mob BETWEEN a.mob - 5 AND a.mob) AS w6,
         (SELECT max(b.dpd) FROM snaps b WHERE b.loan_id = a.loan_id AND b.mob BETWEEN a.mob - 11 AND a.mob) AS w12,
         (SELECT count(*) FROM snaps b WHERE b.loan_id = a.loan_id AND b.mob BETWEEN a.mob - 5 AND a.mob
            AND b.dpd > 0) AS late6,
         CASE WHEN a.dpd = 0 THEN 0 ELSE a.mob - coalesce((SELECT max(b.mob) FROM snaps b
            WHERE b.loan_id = a.loan_id AND b.mob < a.mob AND b.dpd = 0), -1) END AS streak,
         a.mob - (SELECT max(b.mob) FROM snaps b WHERE b.loan_id = a.loan_id AND b.mob <= a.mob
            AND b.dpd > 0) AS since,
         (SELECT CASE WHEN b.balance_cents <> 0 THEN a.balance_cents / b.balance_cents END FROM snaps b
            WHERE b.loan_id = a.loan_id AND b.mob = a.mob - 3) AS ratio
  FROM snaps a
)
SELECT loan_id, snapshot_date, mob, w3::INT AS worst_dpd_3, w6::INT AS worst_dpd_6, w12::INT AS worst_dpd_12,
       late6::INT AS months_late_6, streak::INT AS late_streak, since::INT AS months_since_late,
       ratio::DOUBLE AS balance_ratio
FROM f
"""

GAINS_TABLE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
dist AS (SELECT bureau_score AS s, count(*) AS c, sum(bad) AS b FROM scored GROUP BY 1),
cum AS (SELECT s, c, b, sum(c) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc,
               sum(c) OVER () AS tot, min(s) OVER () AS mn FROM dist),
cuts AS (SELECT DISTINCT s FROM cum, range(1, 10) r(i)
         WHERE cc * 10 >= i * tot AND (cc - c) * 10 < i * tot AND s > mn),
edges AS (SELECT s, row_number() OVER (ORDER BY s) AS k FROM cuts),
banded AS (SELECT sc.bad, sc.bureau_score,
                  1 + (SELECT count(*) FROM edges e WHERE e.s <= sc.bureau_score) AS band FROM scored sc),
per AS (SELECT band, count(*) AS n, sum(bad) AS bads FROM banded GROUP BY band),
totals AS (SELECT sum(n) AS tn, sum(bads) AS tb FROM per)
SELECT band::INT AS band, (SELECT s FROM edges WHERE k = band - 1)::INT AS lo,
       (SELECT s FROM edges WHERE k = band)::INT AS hi, n, bads::BIGINT AS bads, (n - bads)::BIGINT AS goods,
       bads / n AS bad_rate, CASE WHEN bads > 0 THEN (n - bads) / bads END AS odds,
       (bads / n) / (tb / tn) AS lift,
       sum(bads) OVER (ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / tb AS cum_bad_capture
FROM per, totals
UNION ALL
SELECT 0, NULL, NULL, tn, tb::BIGINT, (tn - tb)::BIGINT, tb / tn, CASE WHEN tb > 0 THEN (tn - tb) / tb END, 1.0, 1.0
FROM totals
"""

_APPS = """apps AS (
  SELECT * FROM applications QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at) = 1
)"""


def _finite(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col} END"


def _quantile(expr: str, num: int, den: int, where: str) -> str:
    """Smallest training value whose cumulative share reaches num/den (exact integer comparison)."""
    return f"""(SELECT min(x) FROM (
      SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n
      FROM (SELECT {expr} AS x FROM apps WHERE {where}) WHERE x IS NOT NULL) WHERE rn * {den} >= {num} * n)"""


_TRAIN = "submitted_at < TIMESTAMP '2024-01-01 00:00:00'"

IMPUTE = f"""
WITH {_APPS}, norm AS (
  SELECT app_id, income, debt_to_income, bureau_score, nullif(lower(trim(housing)), '') AS housing,
         submitted_at FROM apps
), fills AS (
  SELECT {_quantile(_finite("income"), 1, 2, _TRAIN)} AS income,
         {_quantile(_finite("debt_to_income"), 1, 2, _TRAIN)} AS dti,
         {_quantile("bureau_score", 1, 2, _TRAIN)} AS bureau,
         (SELECT housing FROM norm WHERE {_TRAIN} AND housing IS NOT NULL
          GROUP BY housing ORDER BY count(*) DESC, housing LIMIT 1) AS housing
)
SELECT n.app_id,
       coalesce({_finite("n.income")}, f.income) AS income,
       coalesce({_finite("n.debt_to_income")}, f.dti) AS debt_to_income,
       coalesce(n.bureau_score, f.bureau)::INT AS bureau_score,
       coalesce(n.housing, f.housing) AS housing,
       CASE WHEN {_finite("n.income")} IS NULL THEN 1 ELSE 0 END AS income_missing,
       CASE WHEN {_finite("n.debt_to_income")} IS NULL THEN 1 ELSE 0 END AS debt_to_income_missing,
       CASE WHEN n.bureau_score IS NULL THEN 1 ELSE 0 END AS bureau_score_missing,
       CASE WHEN n.housing IS NULL THEN 1 ELSE 0 END AS housing_missing
FROM norm n, fills f
"""


def _capped(col: str, special: str | None, cast: str) -> str:
    x = _finite(col)
    regular = f"({x}) IS NOT NULL" + (f" AND {col} <> {special}" if special is not None else "")
    lo = _quantile(x, 1, 100, f"{_TRAIN} AND {regular}")
    hi = _quantile(x, 99, 100, f"{_TRAIN} AND {regular}")
    keep = f"({x}) IS NULL" + (f" OR {col} = {special}" if special is not None else "")
    return f"(CASE WHEN {keep} THEN {x} ELSE least(greatest({x}, {lo}), {hi}) END)::{cast} AS {col}"


CAP_OUTLIERS = f"""
WITH {_APPS}
SELECT app_id, {_capped("amount", None, "DOUBLE")}, {_capped("income", None, "DOUBLE")},
       {_capped("debt_to_income", None, "DOUBLE")}, {_capped("employment_years", "-1", "INT")},
       {_capped("inquiries_6m", "-1", "INT")}, {_capped("bureau_score", "0", "INT")}
FROM apps
"""

APPLY_EXCLUSIONS = f"""
WITH {_APPS}, broker AS (
  SELECT customer_id FROM apps GROUP BY customer_id ORDER BY count(DISTINCT app_id) DESC, customer_id LIMIT 1
), people AS (
  SELECT customer_id, CASE WHEN birth_date = DATE '1900-01-01' THEN NULL ELSE birth_date END AS birth
  FROM borrowers
), tagged AS (
  SELECT a.app_id,
         CASE WHEN a.decision = 'review' THEN 1
              WHEN b.customer_id IS NULL THEN 2
              WHEN a.customer_id = (SELECT customer_id FROM broker) THEN 3
              WHEN year(a.submitted_at) - year(b.birth)
                   - CASE WHEN strftime(a.submitted_at, '%m%d') < strftime(b.birth, '%m%d') THEN 1 ELSE 0 END < 18
                THEN 4
              WHEN a.amount < 100 THEN 5 ELSE 6 END AS step
  FROM apps a LEFT JOIN people b ON b.customer_id = a.customer_id
), steps AS (
  SELECT * FROM (VALUES (1, 'review'), (2, 'unknown_customer'), (3, 'broker'), (4, 'minor'),
                        (5, 'tiny_amount'), (6, 'kept')) v(step, rule)
), counts AS (
  SELECT s.step, s.rule, count(t.app_id) AS c FROM steps s LEFT JOIN tagged t ON t.step = s.step GROUP BY ALL
)
SELECT step::INT AS step, rule, (CASE WHEN step = 6 THEN 0 ELSE c END)::BIGINT AS excluded,
       (CASE WHEN step = 6 THEN c
             ELSE (SELECT count(*) FROM tagged) - sum(c) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING
                                                                AND CURRENT ROW) END)::BIGINT AS remaining
FROM counts
"""

# Numeric application features with their special code (None when there is none).
_NUMERIC = [("amount", None), ("income", None), ("debt_to_income", None), ("employment_years", "-1"),
            ("inquiries_6m", "-1"), ("bureau_score", "0")]


def _bin_block(feature: str, special: str | None, where: str, cuts_sql: str) -> str:
    """Bin rows of one feature: range bins from ``cuts_sql`` (a query over ``vals``), missing and special."""
    x = _finite(feature)
    is_special = f"{feature} = {special}" if special is not None else "FALSE"
    return f"""(
  WITH raw AS (SELECT {x} AS x, {is_special} AS sp FROM apps WHERE {where}),
  vals AS (SELECT x FROM raw WHERE x IS NOT NULL AND NOT sp),
  cuts AS ({cuts_sql}),
  edges AS (SELECT x AS cut, row_number() OVER (ORDER BY x) AS k FROM cuts),
  ranges AS (SELECT r.i AS bin_id FROM range(0, (SELECT count(*) FROM edges) + 1) r(i)
             WHERE EXISTS (SELECT 1 FROM vals))
  SELECT '{feature}' AS feature, bin_id::INT AS bin_id, 'range' AS kind,
         (SELECT cut FROM edges WHERE k = bin_id)::DOUBLE AS lo,
         (SELECT cut FROM edges WHERE k = bin_id + 1)::DOUBLE AS hi
  FROM ranges
  UNION ALL SELECT '{feature}', -1, 'missing', NULL, NULL WHERE EXISTS (SELECT 1 FROM raw WHERE x IS NULL)
  UNION ALL SELECT '{feature}', -2, 'special', {special or 'NULL'}, {special or 'NULL'}
    WHERE EXISTS (SELECT 1 FROM raw WHERE sp)
)"""


_DECILE_CUTS = """SELECT DISTINCT x FROM (
      SELECT x, count(*) AS c, sum(count(*)) OVER (ORDER BY x) AS cc, sum(count(*)) OVER () AS n
      FROM vals GROUP BY x) v, range(1, 10) r(i)
    WHERE cc * 10 >= i * n AND (cc - c) * 10 < i * n AND x > (SELECT min(x) FROM vals)"""

_WIDTH_CUTS = """SELECT DISTINCT mn + i * (mx - mn) / 10 AS x
    FROM (SELECT min(x) AS mn, max(x) AS mx FROM vals) m, range(1, 10) r(i) WHERE mx > mn"""

BIN_QUANTILE = f"""
WITH {_APPS}
""" + "\nUNION ALL\n".join(f"SELECT * FROM {_bin_block(f, sp, _TRAIN, _DECILE_CUTS)}" for f, sp in _NUMERIC)

BIN_EQUAL_WIDTH = f"""
WITH {_APPS}
""" + "\nUNION ALL\n".join(f"SELECT * FROM {_bin_block(f, sp, 'TRUE', _WIDTH_CUTS)}" for f, sp in _NUMERIC)


def _cuts_of(rows: str, feature_expr: str, special: str | None) -> str:
    """Exact decile cuts of one feature over the rows of CTE ``rows`` (missing and special left out)."""
    x = _finite(feature_expr)
    sp = f" AND {feature_expr} <> {special}" if special is not None else ""
    return f"""(SELECT DISTINCT x FROM (
      SELECT x, count(*) AS c, sum(count(*)) OVER (ORDER BY x) AS cc, sum(count(*)) OVER () AS n
      FROM (SELECT {x} AS x FROM {rows} WHERE ({x}) IS NOT NULL{sp}) GROUP BY x) v, range(1, 10) r(i)
    WHERE cc * 10 >= i * n AND (cc - c) * 10 < i * n
      AND x > (SELECT min({x}) FROM {rows} WHERE ({x}) IS NOT NULL{sp}))"""


def _bin_of(feature_expr: str, special: str | None, cuts: str) -> str:
    x = _finite(feature_expr)
    sp = f"WHEN {feature_expr} = {special} THEN -2 " if special is not None else ""
    return f"CASE WHEN ({x}) IS NULL THEN -1 {sp}ELSE (SELECT count(*) FROM {cuts} c WHERE c.x <= {x}) END"


APPLY_BINS = f"""
WITH {_APPS}, train AS (SELECT * FROM apps WHERE {_TRAIN})
""" + "\nUNION ALL\n".join(
    f"SELECT app_id, '{f}' AS feature, ({_bin_of(f, sp, _cuts_of('train', f, sp))})::INT AS bin_id FROM apps"
    for f, sp in _NUMERIC)

_AGE = ("CASE WHEN b.birth_date IS NULL OR b.birth_date = DATE '1900-01-01' THEN NULL ELSE "
        "year(a.submitted_at) - year(b.birth_date) - CASE WHEN strftime(a.submitted_at, '%m%d') < "
        "strftime(b.birth_date, '%m%d') THEN 1 ELSE 0 END END")

_IV_NUMERIC = _NUMERIC + [("age", None)]
_IV_LEVELS = [("housing", "nullif(lower(trim(housing)), '')"), ("channel", "nullif(lower(trim(channel)), '')"),
              ("product_code", "nullif(upper(trim(product_code)), '')")]

INFORMATION_VALUE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
train AS (
  SELECT a.*, {_AGE} AS age FROM labelled a LEFT JOIN borrowers b ON b.customer_id = a.customer_id
  WHERE a.{_TRAIN}
), binned AS (
""" + "\n  UNION ALL\n".join(
    [f"  SELECT '{f}' AS feature, ({_bin_of(f, sp, _cuts_of('train', f, sp))})::VARCHAR AS bin, bad FROM train"
     for f, sp in _IV_NUMERIC]
    + [f"  SELECT '{f}', coalesce({e}, '-1'), bad FROM train" for f, e in _IV_LEVELS]) + """
), cells AS (
  SELECT feature, bin, sum(1 - bad) AS g, sum(bad) AS b FROM binned GROUP BY feature, bin
), tot AS (SELECT feature, sum(g) AS tg, sum(b) AS tb FROM cells GROUP BY feature),
terms AS (
  SELECT c.feature,
         (CASE WHEN c.g = 0 OR c.b = 0 THEN c.b + 0.5 ELSE c.b END) / t.tb AS bs,
         (CASE WHEN c.g = 0 OR c.b = 0 THEN c.g + 0.5 ELSE c.g END) / t.tg AS gs
  FROM cells c JOIN tot t USING (feature)
), per AS (SELECT feature, sum((bs - gs) * ln(bs / gs)) AS iv, count(*)::INT AS n_bins FROM terms GROUP BY feature)
SELECT feature, iv, n_bins, (rank() OVER (ORDER BY iv DESC))::INT AS rank FROM per
"""


_SETTLED = f"""
pays AS (
  SELECT loan_id, CAST(paid_at AS DATE) AS d, sum(amount_cents) AS amt
  FROM (SELECT DISTINCT payment_id, loan_id, paid_at, amount_cents FROM payments)
  WHERE CAST(paid_at AS DATE) <= {AS_OF} GROUP BY ALL
), net AS (
  SELECT loan_id, d, sum(amt) OVER (PARTITION BY loan_id ORDER BY d) AS net FROM pays
), floor_net AS (
  SELECT loan_id, d, min(net) OVER (PARTITION BY loan_id ORDER BY d DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fl FROM net
), sched AS (
  SELECT loan_id, term, due_date, due_cents,
         sum(due_cents) OVER (PARTITION BY loan_id ORDER BY due_date, term
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due_cents
  FROM installments
), settled AS (
  SELECT s.*, (SELECT min(f.d) FROM floor_net f WHERE f.loan_id = s.loan_id AND f.fl >= s.cum_due_cents)
           AS paid_date
  FROM sched s
)"""

ALLOCATE_PAYMENTS = f"""
WITH {_SETTLED.strip()}
SELECT loan_id, term, due_date, due_cents, cum_due_cents, paid_date,
       date_diff('day', due_date, paid_date)::INT AS days_late
FROM settled
"""

RECOVERY_CURVE = f"""
WITH {_SETTLED.strip()}, late AS (
  SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, due_cents,
         date_diff('day', due_date, paid_date) AS days_late
  FROM settled WHERE due_date <= {AS_OF} AND (paid_date IS NULL OR paid_date > due_date)
), cells AS (
  SELECT due_month, sum(due_cents) AS od,
         sum(CASE WHEN days_late <= 30 THEN due_cents ELSE 0 END) AS r30,
         sum(CASE WHEN days_late <= 60 THEN due_cents ELSE 0 END) AS r60,
         sum(CASE WHEN days_late <= 90 THEN due_cents ELSE 0 END) AS r90,
         sum(CASE WHEN days_late <= 180 THEN due_cents ELSE 0 END) AS r180
  FROM late GROUP BY due_month
)
SELECT due_month, od::BIGINT AS overdue_cents,
       CASE WHEN last_day(due_month) + INTERVAL 30 DAY <= {AS_OF} THEN r30 / od END AS rec_30,
       CASE WHEN last_day(due_month) + INTERVAL 60 DAY <= {AS_OF} THEN r60 / od END AS rec_60,
       CASE WHEN last_day(due_month) + INTERVAL 90 DAY <= {AS_OF} THEN r90 / od END AS rec_90,
       CASE WHEN last_day(due_month) + INTERVAL 180 DAY <= {AS_OF} THEN r180 / od END AS rec_180
FROM cells
"""

_WOE_TERMS = """
cells AS (SELECT {by} feature, bin_id, count(*) AS n, sum(1 - bad) AS g, sum(bad) AS b FROM binned GROUP BY ALL),
tot AS (SELECT {by} feature, sum(g) AS tg, sum(b) AS tb FROM cells GROUP BY ALL),
woe AS (
  -- a group without bads or without goods has no shares, so its WOE and IV are undefined (null)
  SELECT c.*, CASE WHEN t.tb = 0 OR t.tg = 0 THEN NULL WHEN c.n = 0 THEN 0.0 ELSE ln(
           ((CASE WHEN c.g = 0 OR c.b = 0 THEN c.b + 0.5 ELSE c.b END) / t.tb)
           / ((CASE WHEN c.g = 0 OR c.b = 0 THEN c.g + 0.5 ELSE c.g END) / t.tg)) END AS woe,
         CASE WHEN t.tb > 0 AND t.tg > 0 THEN
           (CASE WHEN c.g = 0 OR c.b = 0 THEN c.b + 0.5 ELSE c.b END) / t.tb
           - (CASE WHEN c.g = 0 OR c.b = 0 THEN c.g + 0.5 ELSE c.g END) / t.tg END AS gap
  FROM cells c JOIN tot t USING ({using})
)"""

BIN_STATS = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
train AS (SELECT * FROM labelled WHERE {_TRAIN}),
binned AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, '{f}' AS feature, "
    f"({_bin_of(f, sp, _cuts_of('train', f, sp))})::INT AS bin_id, bad FROM labelled" for f, sp in _NUMERIC) + """
), """ + _WOE_TERMS.strip().format(by="month,", using="month, feature") + """
SELECT month, feature, bin_id, n, g::BIGINT AS good, b::BIGINT AS bad, b / n AS bad_rate, woe, gap * woe AS iv
FROM woe
"""

ENCODE_WOE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
train AS (SELECT * FROM labelled WHERE {_TRAIN}),
binned AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{f}' AS feature, ({_bin_of(f, sp, _cuts_of('train', f, sp))})::INT AS bin_id, bad FROM train"
    for f, sp in _NUMERIC) + """
), """ + _WOE_TERMS.strip().format(by="", using="feature") + """,
all_bins AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT app_id, '{f}' AS feature, ({_bin_of(f, sp, _cuts_of('train', f, sp))})::INT AS bin_id FROM apps"
    for f, sp in _NUMERIC) + """
), coded AS (
  SELECT a.app_id, a.feature, coalesce(w.woe, 0.0) AS woe
  FROM all_bins a LEFT JOIN woe w ON w.feature = a.feature AND w.bin_id = a.bin_id
)
SELECT app_id,
       max(woe) FILTER (WHERE feature = 'amount') AS woe_amount,
       max(woe) FILTER (WHERE feature = 'income') AS woe_income,
       max(woe) FILTER (WHERE feature = 'debt_to_income') AS woe_debt_to_income,
       max(woe) FILTER (WHERE feature = 'employment_years') AS woe_employment_years,
       max(woe) FILTER (WHERE feature = 'inquiries_6m') AS woe_inquiries_6m,
       max(woe) FILTER (WHERE feature = 'bureau_score') AS woe_bureau_score
FROM coded GROUP BY app_id
"""

CALIBRATION_TABLE = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
rows AS (SELECT 1.0 / (1.0 + exp((bureau_score - 600.0) / 40.0)) AS pd, bad FROM scored),
dist AS (SELECT pd AS x, count(*) AS c, sum(count(*)) OVER (ORDER BY pd) AS cc, sum(count(*)) OVER () AS n
         FROM rows GROUP BY pd),
cuts AS (SELECT DISTINCT x FROM dist, range(1, 10) r(i)
         WHERE cc * 10 >= i * n AND (cc - c) * 10 < i * n AND x > (SELECT min(pd) FROM rows)),
banded AS (SELECT pd, bad, 1 + (SELECT count(*) FROM cuts WHERE cuts.x <= rows.pd) AS band FROM rows),
per AS (SELECT band, count(*) AS n, sum(pd) AS expected, sum(bad) AS observed, avg(pd) AS mean_pd,
               avg(bad) AS bad_rate FROM banded GROUP BY band)
SELECT band::INT AS band, n, expected, observed::BIGINT AS observed, mean_pd, bad_rate,
       NULL::DOUBLE AS brier, NULL::DOUBLE AS hl FROM per
UNION ALL
SELECT 0, count(*), sum(pd), sum(bad)::BIGINT, avg(pd), avg(bad), avg((pd - bad) * (pd - bad)),
       (SELECT sum((observed - expected) * (observed - expected) / (expected * (1 - mean_pd))) FROM per)
FROM rows
"""

_PSI_FEATURES = [("inquiries_6m", "-1"), ("bureau_score", "0"), ("amount", None)]

PSI = f"""
WITH {_APPS}, base AS (SELECT * FROM apps WHERE year(submitted_at) = 2022),
binned AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, year(submitted_at) AS y, '{f}' AS feature, "
    f"({_bin_of(f, sp, _cuts_of('base', f, sp))})::INT AS bin_id FROM apps" for f, sp in _PSI_FEATURES) + """
), base_share AS (
  SELECT feature, bin_id, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e
  FROM binned WHERE y = 2022 GROUP BY feature, bin_id
), month_share AS (
  SELECT month, feature, bin_id, count(*) / sum(count(*)) OVER (PARTITION BY month, feature) AS a
  FROM binned WHERE month >= DATE '2023-01-01' GROUP BY month, feature, bin_id
), grid AS (
  SELECT m.month, b.feature, b.bin_id FROM (SELECT DISTINCT month, feature FROM month_share) m
  JOIN base_share b USING (feature)
  UNION SELECT month, feature, bin_id FROM month_share
), terms AS (
  SELECT g.month, g.feature, g.bin_id, coalesce(b.e, 0.0) AS base_share, coalesce(m.a, 0.0) AS share,
         (greatest(coalesce(m.a, 0.0), 0.0001) - greatest(coalesce(b.e, 0.0), 0.0001))
           * ln(greatest(coalesce(m.a, 0.0), 0.0001) / greatest(coalesce(b.e, 0.0), 0.0001)) AS psi
  FROM grid g LEFT JOIN base_share b USING (feature, bin_id)
  LEFT JOIN month_share m USING (month, feature, bin_id)
)
SELECT month, feature, bin_id, base_share, share, psi FROM terms
UNION ALL
SELECT month, feature, NULL, sum(base_share), sum(share), sum(psi) FROM terms GROUP BY month, feature
"""

ENCODE_TARGET = f"""
WITH {_snapshots(12)}, {_LABELS.strip()},
rows AS (SELECT app_id, (customer_id % 5)::INT AS fold, bad,
                coalesce(nullif(upper(trim(product_code)), ''), chr(0) || 'null') AS pc,
                coalesce(nullif(lower(trim(channel)), ''), chr(0) || 'null') AS ch FROM labelled),
folds AS (SELECT f.fold, (SELECT count(*) FROM rows r WHERE r.fold <> f.fold) AS n,
                 (SELECT sum(bad) FROM rows r WHERE r.fold <> f.fold) AS s FROM (SELECT DISTINCT fold FROM rows) f)
SELECT r.app_id, r.fold,
       ((SELECT coalesce(sum(bad), 0) FROM rows o WHERE o.pc = r.pc AND o.fold <> r.fold) + 20.0 * f.s / f.n)
         / ((SELECT count(*) FROM rows o WHERE o.pc = r.pc AND o.fold <> r.fold) + 20.0) AS te_product_code,
       ((SELECT coalesce(sum(bad), 0) FROM rows o WHERE o.ch = r.ch AND o.fold <> r.fold) + 20.0 * f.s / f.n)
         / ((SELECT count(*) FROM rows o WHERE o.ch = r.ch AND o.fold <> r.fold) + 20.0) AS te_channel
FROM rows r JOIN folds f USING (fold)
"""


def _profile_block(col: str, numeric: bool) -> str:
    x = f"CAST({col} AS DOUBLE)" if numeric else col
    miss = f"({col} IS NULL OR isnan({x}))" if numeric else f"{col} IS NULL"
    q = {p: _quantile_of(x, miss, num, den) for p, (num, den) in {"p25": (1, 4), "p50": (1, 2), "p75": (3, 4)}.items()}
    nums = (f"min({x}) FILTER (WHERE NOT {miss}) AS min, max({x}) FILTER (WHERE NOT {miss}) AS max, "
            f"avg({x}) FILTER (WHERE NOT {miss}) AS mean, stddev_samp({x}) FILTER (WHERE NOT {miss}) AS stddev, "
            f"{q['p25']} AS p25, {q['p50']} AS p50, {q['p75']} AS p75") if numeric else \
        ("NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
         "NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75")
    return f"""SELECT '{col}' AS feature, count(*) AS n, count(*) FILTER (WHERE {miss}) AS missing,
       count(*) FILTER (WHERE {miss}) / count(*) AS missing_rate,
       count(DISTINCT {x}) FILTER (WHERE NOT {miss}) AS n_distinct,
       coalesce((SELECT max(c) FROM (SELECT count(*) AS c FROM apps WHERE NOT {miss} GROUP BY {x})), 0)
         / count(*) AS top_share,
       {nums}
FROM apps"""


def _quantile_of(x: str, miss: str, num: int, den: int) -> str:
    return f"""(SELECT min(v) FROM (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS k
                FROM (SELECT {x} AS v FROM apps WHERE NOT {miss})) WHERE rn * {den} >= {num} * k)"""


PROFILE = f"""
WITH {_APPS}
""" + "\nUNION ALL\n".join(
    [_profile_block(c, True) for c in ["amount", "term_months", "income", "employment_years", "inquiries_6m",
                                       "bureau_score", "debt_to_income"]]
    + [_profile_block(c, False) for c in ["product_code", "channel", "housing", "decision"]])

LOAD_SAMPLE = """
SELECT app_id, customer_id, submitted_at,
""" + ",\n".join(
    f"  CASE WHEN upper(trim({c})) IN ('', 'NA', 'NULL', 'N/A') THEN NULL ELSE {c} END AS {c}"
    if kind == "s" else
    (f"  CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" if kind == "d" else f"  {c}")
    for c, kind in [("product_code", "s"), ("channel", "s"), ("amount", "d"), ("term_months", "i"),
                    ("income", "d"), ("employment_years", "i"), ("housing", "s"), ("inquiries_6m", "i"),
                    ("bureau_score", "i"), ("debt_to_income", "d"), ("purpose", "s"), ("decision", "s")]) + """
FROM applications
"""


def _screen_profile(col: str, numeric: bool, expr: str | None = None) -> str:
    v = expr or col
    miss = f"({_finite(v)}) IS NULL" if numeric else f"({v}) IS NULL"
    return f"""  SELECT '{col}' AS feature, count(*) FILTER (WHERE {miss}) / count(*) AS missing_rate,
         coalesce((SELECT max(c) FROM (SELECT count(*) AS c FROM train WHERE NOT ({miss}) GROUP BY {v})), 0)
           / count(*) AS top_share
  FROM train"""


SCREEN_FEATURES = INFORMATION_VALUE[:INFORMATION_VALUE.index("SELECT feature, iv, n_bins, (rank()")].rstrip() + """,
prof AS (
""" + "\n  UNION ALL\n".join(
    [_screen_profile(f, True) for f, _ in _IV_NUMERIC] + [_screen_profile(f, False, e) for f, e in _IV_LEVELS]) + """
), decided AS (
  SELECT p.feature, p.missing_rate, p.top_share, per.iv,
         CASE WHEN p.missing_rate > 0.9 THEN 'missing' WHEN p.top_share > 0.95 THEN 'dominant'
              WHEN coalesce(per.iv, 0) < 0.02 THEN 'weak' END AS reason
  FROM prof p LEFT JOIN per USING (feature)
)
SELECT feature, missing_rate, top_share, iv, reason IS NULL AS keep, reason FROM decided
"""


PRIOR_HISTORY_FEATURES = f"""
WITH {_snapshots(None)}, {_APPS},
tot AS (SELECT loan_id, sum(due_cents) AS total FROM installments GROUP BY loan_id),
prior_apps AS (
  SELECT a.app_id,
         count(DISTINCT b.app_id) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 90 DAY) AS p90,
         count(DISTINCT b.app_id) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 365 DAY) AS p365,
         count(DISTINCT b.app_id) FILTER (WHERE b.submitted_at >= a.submitted_at - INTERVAL 365 DAY
                                          AND b.decision = 'decline') AS d365
  FROM apps a LEFT JOIN apps b ON b.customer_id = a.customer_id AND b.submitted_at < a.submitted_at
  GROUP BY a.app_id
), prior_loans AS (
  SELECT a.app_id, l.loan_id, CAST(a.submitted_at AS DATE) AS d
  FROM apps a JOIN loans l ON l.customer_id = a.customer_id AND l.open_date < CAST(a.submitted_at AS DATE)
), loan_feats AS (
  SELECT pl.app_id, count(*) AS n_loans,
         max((SELECT max(s.dpd) FROM snaps s WHERE s.loan_id = pl.loan_id AND s.snapshot_date < pl.d)) AS worst,
         sum(greatest(coalesce(t.total, 0) - (SELECT coalesce(sum(p.amount_cents), 0) FROM pay p
                                              WHERE p.loan_id = pl.loan_id AND p.paid_date < pl.d), 0)) AS open_cents
  FROM prior_loans pl LEFT JOIN tot t ON t.loan_id = pl.loan_id
  GROUP BY pl.app_id
)
SELECT a.app_id, pa.p90 AS prior_apps_90, pa.p365 AS prior_apps_365, pa.d365 AS prior_declines_365,
       coalesce(lf.n_loans, 0) AS prior_loans,
       -- a prior loan without a month end before the application yet has shown no delinquency
       (CASE WHEN lf.n_loans > 0 THEN coalesce(lf.worst, 0) END)::INT AS prior_worst_dpd,
       coalesce(lf.open_cents, 0)::BIGINT AS prior_open_cents
FROM apps a JOIN prior_apps pa USING (app_id) LEFT JOIN loan_feats lf USING (app_id)
"""


INGEST_APPLICATIONS = f"""
WITH {_APPS}, codes AS (SELECT DISTINCT upper(trim(product_code)) AS code FROM products)
SELECT app_id, customer_id, submitted_at, received_at, CAST(date_trunc('month', submitted_at) AS DATE)
         AS submitted_month,
       nullif(upper(trim(product_code)), '') AS product_code, nullif(lower(trim(channel)), '') AS channel,
       amount, term_months, income, employment_years, nullif(lower(trim(housing)), '') AS housing, inquiries_6m,
       bureau_score, {_finite("debt_to_income")} AS debt_to_income, nullif(trim(purpose), '') AS purpose,
       CASE WHEN documents IS NULL THEN NULL ELSE list_sort(list_distinct(documents)) END AS documents,
       CASE WHEN trim(decision) = '' THEN NULL ELSE decision END AS decision
FROM apps
WHERE amount > 0 AND term_months > 0 AND upper(trim(product_code)) IN (SELECT code FROM codes)
"""

_COMPOSED = {
    "label_performance": LABEL_PERFORMANCE,
    "roll_rates": ROLL_RATES,
    "vintage": VINTAGE,
    "bad_good_separation": BAD_GOOD_SEPARATION,
    "roc_auc": ROC_AUC,
    "cutoff_table": CUTOFF_TABLE,
    "swap_set": SWAP_SET,
    "dedupe_applications": DEDUPE_APPLICATIONS,
    "join_as_of": JOIN_AS_OF,
    "lookback_features": LOOKBACK_FEATURES,
    "promise_kept_rate": PROMISE_KEPT_RATE,
    "contact_effectiveness": CONTACT_EFFECTIVENESS,
    "ingest_bureau_events": INGEST_BUREAU_EVENTS,
    "collection_queue": COLLECTION_QUEUE,
    "portfolio_summary": PORTFOLIO_SUMMARY,
    "collection_labels": COLLECTION_LABELS,
    "behaviour_features": BEHAVIOUR_FEATURES,
    "gains_table": GAINS_TABLE,
    "impute": IMPUTE,
    "cap_outliers": CAP_OUTLIERS,
    "apply_exclusions": APPLY_EXCLUSIONS,
    "bin_quantile": BIN_QUANTILE,
    "bin_equal_width": BIN_EQUAL_WIDTH,
    "apply_bins": APPLY_BINS,
    "information_value": INFORMATION_VALUE,
    "allocate_payments": ALLOCATE_PAYMENTS,
    "recovery_curve": RECOVERY_CURVE,
    "bin_stats": BIN_STATS,
    "encode_woe": ENCODE_WOE,
    "calibration_table": CALIBRATION_TABLE,
    "psi": PSI,
    "encode_target": ENCODE_TARGET,
    "profile": PROFILE,
    "load_sample": LOAD_SAMPLE,
    "screen_features": SCREEN_FEATURES,
    "prior_history_features": PRIOR_HISTORY_FEATURES,
    "ingest_applications": INGEST_APPLICATIONS,
}


def names() -> list[str]:
    files = [f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql")]
    return sorted(set(files) | set(_COMPOSED))


def load(name: str) -> str:
    if name in _COMPOSED:
        return _COMPOSED[name]
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
