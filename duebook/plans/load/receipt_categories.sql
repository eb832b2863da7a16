-- Every category of every bank movement, with its rate as an exact fraction.
-- uses: payment_receipts
SELECT * EXCLUDE (movement, entry, bank_movements), entry.*,
       coalesce(entry.financial_category_rate, 0)::DECIMAL(19, 8) * 0.01 AS fraction,
       [receipt_pos, movement_pos, category_pos] AS line_order
FROM (SELECT *, unnest(movement.financial_categories) AS entry,
             (generate_subscripts(movement.financial_categories, 1) - 1)::INT AS category_pos
      FROM (SELECT *, unnest(bank_movements) AS movement,
                   (generate_subscripts(bank_movements, 1) - 1)::INT AS movement_pos
            FROM payment_receipts))
