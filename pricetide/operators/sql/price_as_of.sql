-- Last observation strictly before 2026-11-30 00:00.
SELECT tracked_product_id, price_history_id, price, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                               ORDER BY recorded_at DESC, price_history_id DESC) AS rn
  FROM price_history WHERE recorded_at < TIMESTAMP '2026-11-30 00:00:00') WHERE rn = 1
