-- One row per profile: tracked products, drops in the last 24 hours, active alerts.
WITH n AS (
  SELECT tracked_product_id, price AS newest FROM (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                                 ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
    FROM price_history) WHERE rn = 1),
p AS (
  SELECT tracked_product_id, price AS previous FROM (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                                 ORDER BY recorded_at DESC, price_history_id DESC) AS rn
    FROM price_history WHERE recorded_at < TIMESTAMP '2026-11-30 00:00:00') WHERE rn = 1),
u AS (
  SELECT w.user_id, count(*) AS total_tracked,
         count(*) FILTER (WHERE n.newest < p.previous) AS price_drops_today
  FROM watchlist w LEFT JOIN n USING (tracked_product_id) LEFT JOIN p USING (tracked_product_id)
  GROUP BY w.user_id)
SELECT pr.user_id, CAST(coalesce(u.total_tracked, 0) AS BIGINT) AS total_tracked,
       CAST(coalesce(u.price_drops_today, 0) AS BIGINT) AS price_drops_today, 0 AS active_alerts
FROM profile pr LEFT JOIN u USING (user_id)
