-- uses: latest_receipts
WITH centered AS (
    SELECT *, count(*) OVER bill AS n,
           list_sort(list(net_amount) OVER bill)[(n + 1) // 2] AS median_amount
    FROM latest_receipts
    WHERE net_amount > 0
    WINDOW bill AS (PARTITION BY company_id, bill_id))
SELECT record_id, receipt_pos, company_id, bill_id, installment_id, net_amount, median_amount,
       list_sort(list(abs(net_amount - median_amount)) OVER (PARTITION BY company_id, bill_id))
           [(n + 1) // 2]::DECIMAL(17, 6) AS median_deviation
FROM centered
WHERE n >= 5
QUALIFY abs(net_amount - median_amount) > greatest(10 * median_deviation, 5 * median_amount)
