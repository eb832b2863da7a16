-- uses: base_rows, pay_rows, ext_rows
WITH orphans AS (
    SELECT 'PAY' AS record_type, record_id, group_pos AS item_pos, run_no, company_id, bill_id,
           installment_id, net_amount AS amount
    FROM pay_rows p
    WHERE NOT EXISTS (
        FROM base_rows b
        WHERE b.run_no = p.run_no AND b.company_id = p.company_id AND b.bill_id = p.bill_id
          AND b.installment_id = p.installment_id
          AND nullif(b.cost_center_id, -1) IS NOT DISTINCT FROM nullif(p.cost_center_id, -1)
          AND upper(rtrim(strip_accents(concat(b.category_id)), ' '))
              = upper(rtrim(strip_accents(concat(p.category_id)), ' ')))
    UNION ALL
    SELECT 'EXT', record_id, entry_pos, run_no, company_id, bill_id, installment_id, statement_net
    FROM ext_rows ANTI JOIN base_rows USING (run_no, company_id, bill_id, installment_id))
SELECT *,
       CASE WHEN company_id IS NULL OR bill_id IS NULL OR installment_id IS NULL THEN 'null_key'
            WHEN EXISTS (FROM base_rows b
                         WHERE b.run_no = o.run_no AND b.company_id = o.company_id
                           AND b.bill_id = o.bill_id AND b.installment_id = o.installment_id)
                THEN 'no_category'
            ELSE 'no_installment' END AS reason
FROM orphans o
UNION ALL
SELECT 'BASE', record_id, 0, run_no, company_id, bill_id, installment_id, original_amount,
       'no_categories'
FROM installment_feed
WHERE coalesce(len(receipts_categories), 0) = 0
