-- Last four steps per product, newest first.
WITH h AS (
  SELECT *, lag(price) OVER (PARTITION BY tracked_product_id
                             ORDER BY recorded_at ASC NULLS LAST, price_history_id) AS prev_price,
         row_number() OVER (PARTITION BY tracked_product_id
                            ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM price_history)
SELECT tracked_product_id, CAST(rn AS INTEGER) AS step, price_history_id, recorded_at, price, prev_price,
       CAST(price - prev_price AS DECIMAL(11,2)) AS delta,
       CASE WHEN prev_price > 0 THEN
         ((2000 * CAST(round(abs(price - prev_price) * 100) AS BIGINT) + CAST(round(prev_price * 100) AS BIGINT))
           // (2 * CAST(round(prev_price * 100) AS BIGINT))) / 10.0 ELSE 0.0 END AS pct,
       price < prev_price AS is_drop,
       coalesce(strftime(recorded_at, '%d %b'), '-') AS day_label
FROM h WHERE rn <= 4 AND prev_price IS NOT NULL
