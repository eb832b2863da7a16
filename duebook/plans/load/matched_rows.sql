-- The flat ledger, with which sides each row took.
-- uses: base_rows, pay_rows, ext_rows
SELECT b.record_id, b.entry_pos, b.run_no, b.company_id, b.company_name, b.cost_center_id,
       b.cost_center_name, b.category_id, b.category_name,
       coalesce(b.customer_id, e.customer_id) AS customer_id,
       coalesce(b.customer_name, e.customer_name) AS customer_name,
       coalesce(b.customer_tax_id, e.customer_tax_id) AS customer_tax_id,
       coalesce(b.document_number, e.document_number) AS document_number,
       b.document_name, b.bill_id, b.installment_id, b.condition_type,
       coalesce(b.issue_date, e.issue_date) AS issue_date,
       coalesce(b.due_date, e.due_date) AS due_date,
       round(coalesce(original_amount * fraction, 0), 2)::DECIMAL(13, 2) AS original_allocated,
       round(coalesce(balance_amount * fraction, 0), 2)::DECIMAL(13, 2) AS balance_allocated,
       round(coalesce(p.net_amount, statement_net * fraction, 0), 2)::DECIMAL(13, 2)
           AS settled_amount,
       coalesce(p.settled_date, statement_date) AS settled_date,
       coalesce(p.addition_amount, 0) AS addition_amount,
       coalesce(p.discount_amount, 0) AS discount_amount,
       round(coalesce(p.net_amount, statement_net * fraction, 0), 2)::DECIMAL(13, 2) AS net_amount,
       p.account_number,
       p.record_id IS NOT NULL AS took_payment,
       e.record_id IS NOT NULL AS took_statement
FROM (SELECT *, rate::DECIMAL(19, 4) * 0.01 AS fraction, coalesce(cost_center_id, -1) AS center,
             upper(rtrim(strip_accents(coalesce(category_id, '')), ' ')) AS code
      FROM base_rows) b
LEFT JOIN (SELECT *, coalesce(cost_center_id, -1) AS center,
                  upper(rtrim(strip_accents(coalesce(category_id, '')), ' ')) AS code
           FROM pay_rows) p USING (run_no, company_id, bill_id, installment_id, center, code)
LEFT JOIN ext_rows e USING (run_no, company_id, bill_id, installment_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY b.record_id, b.entry_pos
    ORDER BY p.record_id DESC, p.group_pos DESC, e.record_id DESC, e.entry_pos DESC)
