-- uses: customer_account_lines
WITH spans AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY customer_id, company_id, line_type
                                     ORDER BY line_no) AS high,
           high - abs(amount) AS low
    FROM customer_account_lines
    WHERE if(line_type = 'charge', amount > 0, amount < 0)),
shared AS (
    SELECT customer_id, d.line_no AS charge_line, c.line_no AS receipt_line, company_id, d.bill_id,
           d.installment_id, least(d.high, c.high) - greatest(d.low, c.low) AS applied
    FROM spans d JOIN spans c USING (customer_id, company_id)
    WHERE d.line_type = 'charge' AND c.line_type = 'receipt' AND d.high > c.low AND c.high > d.low),
used AS (
    SELECT customer_id, line_no, sum(applied) AS used_up
    FROM (SELECT *, unnest([charge_line, receipt_line]) AS line_no FROM shared)
    GROUP BY ALL)
SELECT * REPLACE (applied::DECIMAL(23, 2) AS applied)
FROM (FROM shared
      UNION ALL
      SELECT customer_id, if(amount > 0, line_no, NULL), if(amount < 0, line_no, NULL), company_id,
             if(amount > 0, bill_id, NULL), if(amount > 0, installment_id, NULL),
             abs(amount) - coalesce(used_up, 0)
      FROM spans LEFT JOIN used USING (customer_id, line_no))
WHERE applied > 0
