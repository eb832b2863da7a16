-- uses: latest_receipts
SELECT *, sum(received) OVER account::DECIMAL(27, 6) AS running_total,
       sum(received) OVER (account RANGE INTERVAL 29 DAYS PRECEDING)::DECIMAL(27, 6) AS last_30_days
FROM (SELECT company_id, account_number, payment_date, count(*) AS receipt_count,
             sum(coalesce(net_amount, 0))::DECIMAL(27, 6) AS received
      FROM latest_receipts
      WHERE payment_date IS NOT NULL
      GROUP BY ALL)
WINDOW account AS (PARTITION BY company_id, account_number ORDER BY payment_date)
