-- Per watching user, products whose newest price is below the last price older than 24 hours.
WITH n AS (
  SELECT tracked_product_id, price AS newest FROM (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                                 ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
    FROM price_history) WHERE rn = 1),
p AS (
  SELECT tracked_product_id, price AS previous FROM (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                                 ORDER BY recorded_at DESC, price_history_id DESC) AS rn
    FROM price_history WHERE recorded_at < TIMESTAMP '2026-11-30 00:00:00') WHERE rn = 1)
SELECT w.user_id, CAST(count(*) FILTER (WHERE n.newest < p.previous) AS BIGINT) AS price_drops
FROM watchlist w LEFT JOIN n USING (tracked_product_id) LEFT JOIN p USING (tracked_product_id)
GROUP BY w.user_id
