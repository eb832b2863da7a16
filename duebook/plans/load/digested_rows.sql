-- Stored rows (null run_no) and flat ledger rows, with both digests.
-- uses: matched_rows
SELECT *,
       sha256(concat(company_id || '|', bill_id || '|', installment_id || '|',
                     cost_center_id, '|', category_id)) AS row_key,
       sha256(concat(
           company_id || '|', company_name, '|', cost_center_id, '|', cost_center_name, '|',
           category_id, '|', category_name, '|', customer_id, '|', customer_name, '|',
           customer_tax_id, '|', document_number, '|', document_name, '|', bill_id, '|',
           installment_id, '|', condition_type, '|', issue_date, '|', due_date, '|',
           original_allocated, '|', balance_allocated, '|', settled_amount, '|',
           settled_date || '|', addition_amount, '|', discount_amount, '|', net_amount, '|',
           account_number)) AS row_hash
FROM (FROM stored_ledger UNION ALL BY NAME FROM matched_rows)
