-- Every receipt of every payment record.
SELECT record_id, (place - 1)::INT AS receipt_pos, run_no, company_id, bill_id, installment_id,
       receipt.*
FROM (SELECT *, unnest(receipts) AS receipt, generate_subscripts(receipts, 1) AS place
      FROM payment_feed)
