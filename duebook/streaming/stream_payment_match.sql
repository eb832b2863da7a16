SELECT p.record_id, p.run_no, if(count(i.record_id) > 0, 'matched', 'suspense') AS status,
       count(i.record_id) AS partner_count, max(i.record_id) AS installment_record_id,
       first(client_id ORDER BY i.record_id DESC) AS customer_id,
       first(due_date ORDER BY i.record_id DESC) AS due_date,
       coalesce(first(list_sum([r.net_amount FOR r IN receipts])), 0)::DECIMAL(27, 6) AS received
FROM payment_feed p LEFT JOIN installment_feed i USING (run_no, company_id, bill_id, installment_id)
GROUP BY p.record_id, p.run_no
