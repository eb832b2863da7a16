SELECT request_id, kind, count(ledger_id) AS row_count,
       coalesce(sum(original_allocated), 0)::DECIMAL(23, 2) AS billed,
       coalesce(sum(balance_allocated), 0)::DECIMAL(23, 2) AS balance,
       coalesce(sum(settled_amount), 0)::DECIMAL(23, 2) AS settled
FROM (SELECT DISTINCT * FROM lookup_requests WHERE kind IN ('due', 'settled'))
LEFT JOIN (SELECT *, 'due' AS day_kind, due_date AS day FROM stored_ledger
           UNION ALL SELECT *, 'settled', settled_date FROM stored_ledger)
  ON kind = day_kind
 AND day BETWEEN coalesce(date_from, DATE '-infinity') AND coalesce(date_to, DATE 'infinity')
GROUP BY request_id, kind
