-- uses: latest_installments
SELECT client_id AS customer_id, count(*) AS open_count,
       sum(balance_amount)::DECIMAL(23, 2) AS balance,
       sum(if(due_date < DATE '2025-04-30', balance_amount, 0))::DECIMAL(23, 2) AS overdue
FROM latest_installments
WHERE balance_amount > 0
GROUP BY client_id
