-- Per user, the five watched products with the largest latest drop by amount.
WITH h AS (
  SELECT *, lag(price) OVER (PARTITION BY tracked_product_id
                             ORDER BY recorded_at ASC NULLS LAST, price_history_id) AS prev_price
  FROM price_history),
d AS (
  SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                               ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
  FROM h WHERE prev_price > price),
c AS (
  SELECT w.user_id, d.tracked_product_id, t.product_name, t.product_link,
         d.price AS current_price, CAST(d.prev_price - d.price AS DECIMAL(10,2)) AS delta_amount,
         ((2000 * CAST(round((d.prev_price - d.price) * 100) AS BIGINT) + CAST(round(d.prev_price * 100) AS BIGINT))
           // (2 * CAST(round(d.prev_price * 100) AS BIGINT))) / 10.0 AS delta_pct,
         regexp_replace(lower(regexp_replace(regexp_replace(regexp_extract(coalesce(t.product_link, ''), '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS source_site
  FROM d JOIN watchlist w USING (tracked_product_id) JOIN tracked_product t USING (tracked_product_id)
  WHERE d.rn = 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY delta_amount DESC, tracked_product_id) AS rank
  FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, tracked_product_id, product_name, product_link,
       current_price, delta_amount, delta_pct, source_site
FROM r WHERE rank <= 5
