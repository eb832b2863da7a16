SELECT company_id, array_to_string(segments[:depth], '.') AS node, depth::INT AS depth,
       count(*) AS row_count, count(*) FILTER (depth = len(segments)) AS own_rows,
       coalesce(sum(original_allocated), 0)::DECIMAL(23, 2) AS billed,
       coalesce(sum(balance_allocated), 0)::DECIMAL(23, 2) AS balance,
       coalesce(sum(settled_amount), 0)::DECIMAL(23, 2) AS settled
FROM (SELECT *, generate_subscripts(segments, 1) AS depth
      FROM (SELECT *, string_split(upper(rtrim(strip_accents(concat(category_id)), ' ')), '.')
                      AS segments
            FROM stored_ledger))
GROUP BY company_id, node, depth
