WITH lives AS (
    SELECT company_id, date_trunc('month', issue_date)::DATE AS billed_in,
           greatest(coalesce(settled_date, due_date, issue_date), issue_date) AS cleared_on,
           date_trunc('month', least(cleared_on, DATE '2024-12-31'))::DATE AS cleared_in,
           coalesce(original_allocated, 0) AS amount,
           amount - coalesce(balance_allocated, 0) AS gone
    FROM stored_ledger
    WHERE company_id IS NOT NULL AND issue_date <= DATE '2024-12-31'),
calendar AS (
    SELECT company_id,
           unnest(generate_series(min(billed_in), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lives GROUP BY company_id)
SELECT company_id, month_start,
       sum(if(billed_in < month_start, amount, 0) - if(cleared_in < month_start, gone, 0))
           ::DECIMAL(23, 2) AS opening,
       sum(if(billed_in = month_start, amount, 0))::DECIMAL(23, 2) AS billed,
       sum(if(cleared_in = month_start, gone, 0))::DECIMAL(23, 2) AS cleared,
       (opening + billed - cleared)::DECIMAL(23, 2) AS closing,
       90 * closing / nullif(greatest(
           sum(amount) FILTER (date_diff('month', billed_in, month_start) BETWEEN 0 AND 2), 0), 0)
           AS days_sales_outstanding
FROM calendar JOIN lives USING (company_id)
GROUP BY company_id, month_start
