-- Every installment that a statement lists.
SELECT * EXCLUDE (installments, entry, place), (place - 1)::INT AS entry_pos,
       bill_receivable_id AS bill_id, entry.id AS installment_id, entry.due_date, entry.receipts
FROM (SELECT *, unnest(installments) AS entry, generate_subscripts(installments, 1) AS place
      FROM statement_feed)
