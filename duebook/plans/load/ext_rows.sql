-- uses: statement_entries
SELECT record_id, entry_pos, run_no, company_id, bill_id, installment_id, company_name,
       cost_center.id AS cost_center_id, cost_center.name AS cost_center_name, customer_id,
       customer_name, customer_document AS customer_tax_id, document_number,
       emission_date AS issue_date, due_date,
       round(coalesce(list_sum([r.net_receipt FOR r IN receipts]), 0), 2)::DECIMAL(13, 2)
           AS statement_net,
       list_max([r.receipt_date FOR r IN receipts]) AS statement_date
FROM statement_entries
