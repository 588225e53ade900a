-- Kept and removed rows per table of the timed clean-up.
WITH gone AS (SELECT product_search_id FROM product_search WHERE created_at < TIMESTAMP '2026-12-01 00:00:00')
SELECT 'user_session' AS table_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(expired_at < TIMESTAMP '2026-12-01 00:00:00', false)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE coalesce(expired_at < TIMESTAMP '2026-12-01 00:00:00', false)) AS BIGINT) AS removed
FROM user_session
UNION ALL
SELECT 'product_search',
       CAST(count(*) FILTER (WHERE product_search_id NOT IN (SELECT product_search_id FROM gone)) AS BIGINT),
       CAST(count(*) FILTER (WHERE product_search_id IN (SELECT product_search_id FROM gone)) AS BIGINT)
FROM product_search
UNION ALL
SELECT 'scraped_product',
       CAST(count(*) FILTER (WHERE product_search_id NOT IN (SELECT product_search_id FROM gone)) AS BIGINT),
       CAST(count(*) FILTER (WHERE product_search_id IN (SELECT product_search_id FROM gone)) AS BIGINT)
FROM scraped_product
