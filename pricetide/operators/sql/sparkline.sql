-- Bars of the last seven prices scaled against the whole series.
WITH b AS (
  SELECT tracked_product_id, min(price) AS lo, max(price) AS hi FROM price_history GROUP BY 1),
t AS (
  SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                               ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM price_history),
l AS (
  SELECT t.*, count(*) OVER (PARTITION BY tracked_product_id) AS n,
         max(price) OVER (PARTITION BY tracked_product_id) AS top
  FROM t WHERE rn <= 7)
SELECT l.tracked_product_id, CAST(n - rn + 1 AS INTEGER) AS bar, price_history_id, price,
       CAST((160 * CAST(round((price - lo) * 100) AS BIGINT)
             + CAST(round(CASE WHEN hi = lo THEN 1 ELSE hi - lo END * 100) AS BIGINT))
            // (2 * CAST(round(CASE WHEN hi = lo THEN 1 ELSE hi - lo END * 100) AS BIGINT)) + 10 AS INTEGER) AS height,
       price = top AS is_peak
FROM l JOIN b USING (tracked_product_id)
