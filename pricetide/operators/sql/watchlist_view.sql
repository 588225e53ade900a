-- Every watch with current price, first-seen price, target, notify flag and site.
WITH n AS (
  SELECT tracked_product_id, price AS newest FROM (
    SELECT *, row_number() OVER (PARTITION BY tracked_product_id
                                 ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS rn
    FROM price_history) WHERE rn = 1)
SELECT w.user_id,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY t.created_at DESC NULLS FIRST, t.tracked_product_id) AS INTEGER) AS rank,
       t.tracked_product_id, t.product_name, t.product_link,
       coalesce(n.newest, t.latest_price, 0) AS price,
       coalesce(t.latest_price, 0) AS latest_price,
       nullif(w.target_price, 0) AS target_price,
       coalesce(w.notify, false) AS notify,
       regexp_replace(lower(regexp_replace(regexp_replace(regexp_extract(coalesce(t.product_link, ''), '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS source_site
FROM watchlist w JOIN tracked_product t USING (tracked_product_id) LEFT JOIN n USING (tracked_product_id)
