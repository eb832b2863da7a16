SELECT request_id, kind, totals.*
FROM (SELECT DISTINCT * FROM lookup_requests WHERE kind IN ('key', 'customer')) r,
LATERAL (
    SELECT count(*) AS row_count,
           coalesce(sum(original_allocated), 0)::DECIMAL(23, 2) AS billed,
           coalesce(sum(balance_allocated), 0)::DECIMAL(23, 2) AS balance,
           coalesce(sum(settled_amount), 0)::DECIMAL(23, 2) AS settled,
           min(ledger_id) AS first_ledger_id, max(ledger_id) AS last_ledger_id
    FROM stored_ledger l
    WHERE CASE WHEN kind = 'customer' THEN l.customer_id = r.customer_id
               WHEN r.bill_id IS NULL THEN l.company_id = r.company_id
               ELSE l.company_id = r.company_id AND l.bill_id = r.bill_id
                    AND (r.installment_id IS NULL OR l.installment_id = r.installment_id) END
) totals
