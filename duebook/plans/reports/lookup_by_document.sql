SELECT DISTINCT request_id, ledger_id, l.document_number, l.company_id, l.bill_id, l.installment_id,
       category_id, due_date, balance_allocated, settled_amount
FROM lookup_requests r
JOIN stored_ledger l
  ON upper(rtrim(strip_accents(l.document_number), ' '))
     = upper(rtrim(strip_accents(r.document_number), ' '))
WHERE kind = 'document'
