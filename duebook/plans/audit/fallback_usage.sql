-- uses: matched_rows, base_rows
SELECT m.run_no, m.company_id,
       count(*) FILTER (took_payment) AS from_payment,
       count(*) FILTER (fell_back) AS from_statement,
       count(*) FILTER (NOT took_payment AND NOT took_statement) AS unmatched,
       coalesce(sum(settled_amount) FILTER (fell_back), 0)::DECIMAL(23, 2) AS fallback_amount,
       count(*) FILTER (fell_back AND any_paid) AS mixed_rows,
       coalesce(sum(settled_amount) FILTER (fell_back AND any_paid), 0)::DECIMAL(23, 2)
           AS mixed_amount,
       count(*) FILTER (m.customer_id IS DISTINCT FROM b.customer_id
                        OR m.customer_name IS DISTINCT FROM b.customer_name
                        OR m.customer_tax_id IS DISTINCT FROM b.customer_tax_id
                        OR m.document_number IS DISTINCT FROM b.document_number
                        OR m.issue_date IS DISTINCT FROM b.issue_date
                        OR m.due_date IS DISTINCT FROM b.due_date) AS filled_rows
FROM (SELECT *, took_statement AND NOT took_payment AS fell_back,
             bool_or(took_payment) OVER (PARTITION BY record_id) AS any_paid
      FROM matched_rows) m
JOIN base_rows b USING (record_id, entry_pos)
GROUP BY m.run_no, m.company_id
