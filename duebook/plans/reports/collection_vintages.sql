-- uses: latest_installments, latest_receipts
WITH counted AS (
    SELECT *, date_trunc('quarter', issue_date)::DATE AS cohort
    FROM latest_installments
    WHERE original_amount > 0 AND issue_date <= DATE '2025-04-30'),
grid AS (
    SELECT cohort, sum(original_amount)::DECIMAL(23, 2) AS billed,
           unnest(generate_series(0, date_diff('month', cohort, DATE '2025-04-01')))::INT
               AS age_months
    FROM counted GROUP BY cohort),
cash AS (
    SELECT cohort, greatest(date_diff('month', cohort, payment_date), 0) AS age_months, net_amount
    FROM counted JOIN latest_receipts USING (company_id, bill_id, installment_id)
    WHERE payment_date <= DATE '2025-04-30')
SELECT cohort, age_months, billed, coalesce(sum(net_amount), 0)::DECIMAL(27, 6) AS collected,
       sum(collected) OVER (PARTITION BY cohort ORDER BY age_months)::DECIMAL(27, 6) AS cumulative,
       cumulative / billed AS collected_share
FROM grid LEFT JOIN cash USING (cohort, age_months)
GROUP BY cohort, age_months, billed
