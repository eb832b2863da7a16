-- uses: matched_rows
SELECT * EXCLUDE (took_payment, took_statement) FROM matched_rows
