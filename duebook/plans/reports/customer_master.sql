SELECT customer_id,
       first(name ORDER BY priority, run_no DESC, record_id DESC)
           FILTER (trim(name, ' ') <> '') AS customer_name,
       first(tax_id ORDER BY priority, run_no DESC, record_id DESC)
           FILTER (trim(tax_id, ' ') <> '') AS customer_tax_id,
       count(DISTINCT name) FILTER (trim(name, ' ') <> '') AS name_count,
       count(*) AS record_count, count(DISTINCT company_id) AS company_count
FROM (SELECT 1 AS priority, run_no, record_id, company_id, client_id AS customer_id,
             client_name AS name, client_document_number AS tax_id
      FROM installment_feed
      UNION ALL
      SELECT 2, run_no, record_id, company_id, customer_id, customer_name, customer_document
      FROM statement_feed)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
