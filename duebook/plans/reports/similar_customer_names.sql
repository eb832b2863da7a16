-- uses: customer_master
WITH spelled AS (
    SELECT customer_id,
           regexp_replace(lower(strip_accents(customer_name)), '[^a-z0-9]', '', 'g') AS letters
    FROM customer_master
    WHERE length(letters) >= 10)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       levenshtein(a.letters, b.letters)::INT AS distance
FROM spelled a JOIN spelled b ON a.customer_id < b.customer_id
WHERE CASE WHEN abs(length(a.letters) - length(b.letters)) <= 2 THEN distance <= 2 END
