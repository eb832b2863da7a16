SELECT *, (cumulative * 100 + 2500000)::BIGINT // 5000000
          - ((cumulative - balance_allocated) * 100 + 2500000)::BIGINT // 5000000 AS hits
FROM (SELECT ledger_id, company_id, customer_id, balance_allocated,
             sum(balance_allocated) OVER (PARTITION BY company_id ORDER BY ledger_id)
                 ::DECIMAL(23, 2) AS cumulative
      FROM stored_ledger
      WHERE balance_allocated > 0)
WHERE hits > 0
