-- uses: stock_remaining
FROM stock_remaining WHERE ing_id IS NOT NULL AND (remaining_weight IS NULL OR remaining_weight <= 0)
