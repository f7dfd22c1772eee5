-- Loan-by-month-end delinquency panel (as of 2024-12-31, MOB 0..36), DuckDB dialect.
WITH pay AS (
  SELECT DISTINCT payment_id, loan_id, CAST(paid_at AS DATE) AS paid_date, amount_cents
  FROM payments
), sched AS (
  SELECT loan_id, term, due_date, due_cents,
         sum(due_cents) OVER (PARTITION BY loan_id ORDER BY due_date, term
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_due
  FROM installments
), grid AS (
  SELECT loan_id, mob::INT AS mob,
         last_day(date_trunc('month', open_date) + to_months(mob::INT))::DATE AS s
  FROM loans, range(0, 37) t(mob)
  WHERE last_day(date_trunc('month', open_date) + to_months(mob::INT)) <= DATE '2024-12-31'
), paid AS (
  SELECT g.loan_id, g.s, g.mob, coalesce(sum(p.amount_cents), 0) AS paid
  FROM grid g LEFT JOIN pay p ON p.loan_id = g.loan_id AND p.paid_date <= g.s
  GROUP BY g.loan_id, g.s, g.mob
), pos AS (
  SELECT pa.loan_id, pa.s, pa.mob, pa.paid,
         (SELECT min(i.due_date) FROM sched i
           WHERE i.loan_id = pa.loan_id AND i.cum_due > pa.paid AND i.due_date < pa.s) AS oldest,
         (SELECT coalesce(sum(i.due_cents), 0) FROM sched i
           WHERE i.loan_id = pa.loan_id AND i.due_date < pa.s) AS due_before,
         (SELECT coalesce(sum(i.due_cents), 0) FROM sched i WHERE i.loan_id = pa.loan_id) AS total_due
  FROM paid pa
)
SELECT loan_id, s AS snapshot_date, mob,
       coalesce(date_diff('day', oldest, s), 0)::INT AS dpd,
       CASE WHEN oldest IS NULL THEN 0
            WHEN date_diff('day', oldest, s) <= 30 THEN 1
            WHEN date_diff('day', oldest, s) <= 60 THEN 2
            WHEN date_diff('day', oldest, s) <= 90 THEN 3 ELSE 4 END AS bucket,
       greatest(due_before - paid, 0)::BIGINT AS overdue_cents,
       greatest(total_due - paid, 0)::BIGINT AS balance_cents
FROM pos
