SELECT record_id, (place - 1)::INT AS entry_pos, run_no, company_id, bill_id, installment_id,
       company_name, entry.cost_center_id, entry.cost_center_name,
       entry.financial_category_id AS category_id, entry.financial_category_name AS category_name,
       entry.financial_category_rate AS rate, client_id AS customer_id,
       client_name AS customer_name, client_document_number AS customer_tax_id, document_number,
       document_identification_name AS document_name, condition_type_name AS condition_type,
       issue_date, due_date, original_amount, balance_amount
FROM (SELECT *, unnest(receipts_categories) AS entry,
             generate_subscripts(receipts_categories, 1) AS place
      FROM installment_feed)
