-- uses: latest_receipts
SELECT company_id, date_trunc('month', payment_date)::DATE AS month_start,
       count(*) AS receipt_count,
       coalesce(sum(net_amount), 0)::DECIMAL(27, 6) AS received,
       coalesce(sum(addition_amount), 0)::DECIMAL(27, 6) AS additions,
       coalesce(sum(discount_amount), 0)::DECIMAL(27, 6) AS discounts
FROM latest_receipts
GROUP BY company_id, month_start
