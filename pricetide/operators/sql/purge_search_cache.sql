-- Searches kept by cache retention, with their remaining offers.
SELECT s.product_search_id, s.searched_product_name, s.created_at,
       CAST((SELECT count(*) FROM scraped_product p WHERE p.product_search_id = s.product_search_id) AS BIGINT) AS n_offers
FROM product_search s
WHERE s.created_at IS NULL OR s.created_at >= TIMESTAMP '2026-12-01 00:00:00'
