-- uses: base_rows
SELECT record_id, run_no, company_id, bill_id, installment_id, count(*)::INT AS entry_count,
       sum(coalesce(rate, 0))::DECIMAL(19, 4) AS rate_total,
       sum(round(coalesce(original_amount::DECIMAL(20, 2) * rate * 0.01, 0), 2))::DECIMAL(23, 2)
           AS allocated_total,
       (allocated_total - coalesce(original_amount, 0))::DECIMAL(23, 2) AS residue,
       if(abs(rate_total - 100) > 0.01, 'rates', 'rounding') AS problem
FROM base_rows
GROUP BY record_id, run_no, company_id, bill_id, installment_id, original_amount
HAVING rate_total <> 100 OR residue <> 0
