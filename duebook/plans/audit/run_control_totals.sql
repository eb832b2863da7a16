-- uses: base_rows, pay_rows, ext_rows, flat_ledger, ledger_batch
SELECT run_no, company_id,
       count(*) FILTER (step = 'installment') AS installment_records,
       count(*) FILTER (step = 'payment') AS payment_records,
       count(*) FILTER (step = 'statement') AS statement_records,
       count(*) FILTER (step = 'base') AS base_count,
       count(*) FILTER (step = 'pay') AS pay_count,
       count(*) FILTER (step = 'ext') AS ext_count,
       count(*) FILTER (step = 'batch') AS batch_count,
       coalesce(sum(billed) FILTER (step = 'installment'), 0)::DECIMAL(23, 2) AS billed_in,
       coalesce(sum(paid) FILTER (step = 'pay'), 0)::DECIMAL(23, 2) AS paid_in,
       coalesce(sum(billed) FILTER (step = 'batch'), 0)::DECIMAL(23, 2) AS billed_out,
       coalesce(sum(paid) FILTER (step = 'batch'), 0)::DECIMAL(23, 2) AS settled_out
FROM (SELECT run_no, company_id, 'installment', original_amount, 0 FROM installment_feed
      UNION ALL SELECT run_no, company_id, 'payment', 0, 0 FROM payment_feed
      UNION ALL SELECT run_no, company_id, 'statement', 0, 0 FROM statement_feed
      UNION ALL SELECT run_no, company_id, 'base', 0, 0 FROM base_rows
      UNION ALL SELECT run_no, company_id, 'pay', 0, net_amount FROM pay_rows
      UNION ALL SELECT run_no, company_id, 'ext', 0, 0 FROM ext_rows
      UNION ALL SELECT run_no, company_id, 'batch', original_allocated, settled_amount
                FROM flat_ledger SEMI JOIN ledger_batch USING (record_id, entry_pos)
     ) AS counted (run_no, company_id, step, billed, paid)
GROUP BY run_no, company_id
