WITH uses AS (
    SELECT 'stored' AS place, NULL AS run_no, company_id, bill_id, installment_id, cost_center_id,
           coalesce(category_id, '') AS category_id
    FROM stored_ledger
    UNION ALL
    SELECT place, run_no, company_id, bill_id, installment_id, entry.cost_center_id,
           coalesce(entry.financial_category_id, '')
    FROM (SELECT 'feed' AS place, *, unnest(receipts_categories) AS entry FROM installment_feed
          UNION ALL
          SELECT 'manual', *, unnest(receipts_categories) FROM manual_installment_feed)),
keys AS (
    SELECT sha256(concat_ws('|', company_id, bill_id, installment_id,
                            coalesce(cost_center_id::VARCHAR, ''), category_id)) AS row_key,
           company_id, bill_id, installment_id, cost_center_id, category_id,
           count(*) FILTER (place = 'stored') AS stored_uses,
           count(*) FILTER (place = 'feed') AS feed_uses,
           count(*) FILTER (place = 'manual') AS manual_uses, max(run_no) AS last_run_no
    FROM uses
    GROUP BY ALL)
SELECT row_key,
       row_number() OVER (sharing ORDER BY company_id NULLS FIRST, bill_id NULLS FIRST,
                          installment_id NULLS FIRST, cost_center_id NULLS FIRST,
                          category_id)::INT AS key_no,
       company_id, bill_id, installment_id, cost_center_id, category_id,
       (count(*) OVER sharing)::INT AS key_count, stored_uses, feed_uses, manual_uses, last_run_no
FROM keys
WINDOW sharing AS (PARTITION BY row_key)
QUALIFY key_count > 1
