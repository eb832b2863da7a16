WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, if(trim(bare, '0') <> '', bare, NULL) AS tax_id
    FROM (SELECT customer_id,
                 upper(regexp_replace(customer_tax_id, '[^A-Za-z0-9]', '', 'g')) AS bare
          FROM (SELECT customer_id, customer_tax_id FROM stored_ledger
                UNION SELECT client_id, client_document_number FROM installment_feed
                UNION SELECT customer_id, customer_document FROM statement_feed))
    WHERE customer_id IS NOT NULL),
reaches (customer_id, other) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reaches r JOIN holdings a ON a.customer_id = r.other JOIN holdings b USING (tax_id))
SELECT r.customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT tax_id) AS tax_id_count
FROM reaches r JOIN holdings h ON h.customer_id = r.other
GROUP BY r.customer_id
