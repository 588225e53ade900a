-- Child rows kept and removed when every parent link must resolve.
SELECT 'scraped_product' AS child_table,
       CAST(count(*) FILTER (WHERE product_search_id IN (SELECT product_search_id FROM product_search)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE product_search_id IS NULL OR product_search_id NOT IN (SELECT product_search_id FROM product_search)) AS BIGINT) AS removed
FROM scraped_product
UNION ALL
SELECT 'watchlist',
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM profile)
                               AND tracked_product_id IN (SELECT tracked_product_id FROM tracked_product)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT (coalesce(user_id IN (SELECT user_id FROM profile), false)
                               AND coalesce(tracked_product_id IN (SELECT tracked_product_id FROM tracked_product), false))) AS BIGINT)
FROM watchlist
UNION ALL
SELECT 'price_history',
       CAST(count(*) FILTER (WHERE tracked_product_id IN (SELECT tracked_product_id FROM tracked_product)) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce(tracked_product_id IN (SELECT tracked_product_id FROM tracked_product), false)) AS BIGINT)
FROM price_history
