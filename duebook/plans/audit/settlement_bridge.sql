-- uses: matched_rows, pay_rows, ledger_batch, unmatched_feed_rows, run_control_totals
WITH kept AS (
    SELECT *, coalesce(cost_center_id, -1) AS center,
           upper(rtrim(strip_accents(coalesce(category_id, '')), ' ')) AS code
    FROM matched_rows SEMI JOIN ledger_batch USING (record_id, entry_pos)),
payments AS (
    SELECT *, coalesce(cost_center_id, -1) AS center,
           upper(rtrim(strip_accents(coalesce(category_id, '')), ' ')) AS code,
           1 = row_number() OVER (
               PARTITION BY run_no, company_id, bill_id, installment_id, center, code
               ORDER BY record_id DESC, group_pos DESC) AS is_last,
           EXISTS (FROM unmatched_feed_rows u
                   WHERE record_type = 'PAY' AND u.record_id = p.record_id
                     AND item_pos = group_pos) AS is_unmatched
    FROM pay_rows p),
fates AS (
    SELECT run_no, company_id, net_amount, is_unmatched, if(is_last, coalesce(n, 0), 0) AS takers
    FROM payments
    LEFT JOIN (SELECT run_no, company_id, bill_id, installment_id, center, code, count(*) AS n
               FROM kept GROUP BY ALL)
        USING (run_no, company_id, bill_id, installment_id, center, code)),
parts AS (
    SELECT run_no, company_id FROM run_control_totals
    UNION ALL BY NAME FROM fates
    UNION ALL BY NAME SELECT run_no, company_id, settled_amount, took_payment FROM kept
    UNION ALL BY NAME
    SELECT run_no, company_id, round(list_sum([r.net_amount FOR r IN receipts]), 2) AS cash
    FROM payment_feed)
SELECT run_no, company_id, coalesce(COLUMNS(* EXCLUDE (run_no, company_id)), 0)::DECIMAL(23, 2)
FROM (SELECT run_no, company_id, sum(cash) AS received,
             coalesce(sum(net_amount), 0) - coalesce(sum(cash), 0) AS weighting,
             sum(net_amount) FILTER (is_unmatched) AS unmatched,
             sum(net_amount) FILTER (NOT is_unmatched AND takers = 0) AS superseded,
             sum(net_amount * (takers - 1)) FILTER (takers > 1) AS reused,
             sum(settled_amount) FILTER (NOT took_payment) AS from_statements,
             sum(settled_amount) AS settled
      FROM parts
      GROUP BY run_no, company_id)
