-- uses: final_ledger, ledger_batch
SELECT row_key, company_id, bill_id, installment_id, cost_center_id, category_id,
       original_allocated, balance_allocated, last_run_no
FROM final_ledger f
JOIN (SELECT company_id, bill_id, installment_id, max(run_no) AS last_run_no
      FROM installment_feed JOIN feed_runs USING (run_no)
      GROUP BY ALL) USING (company_id, bill_id, installment_id)
WHERE NOT EXISTS (FROM ledger_batch b WHERE b.row_key = f.row_key AND b.run_no = last_run_no)
