-- uses: base_rows, receipt_categories
WITH entries AS (
    SELECT cost_center_id, cost_center_name, category_id, category_name FROM base_rows
    UNION ALL
    SELECT cost_center_id, cost_center_name, financial_category_id, financial_category_name
    FROM receipt_categories),
counts AS (
    SELECT kind, code, name, count(*) AS n
    FROM (SELECT 'cost_center' AS kind, cost_center_id::VARCHAR AS code, cost_center_name AS name
          FROM entries WHERE cost_center_id <> -1
          UNION ALL
          SELECT 'category', upper(rtrim(strip_accents(category_id), ' ')), category_name
          FROM entries)
    WHERE code <> ''
    GROUP BY ALL)
SELECT kind, code, sum(n)::BIGINT AS use_count, count(*) FILTER (name <> '') AS name_count,
       first(name ORDER BY n DESC, name) FILTER (name <> '') AS label,
       coalesce(max(n) FILTER (name <> ''), 0) AS label_uses
FROM counts
GROUP BY kind, code
