-- Rows of each stored table that keep the limits, the uniqueness and the links of the schema.
WITH good_profile AS (
    SELECT * FROM profile WHERE greatest(length(username), length(full_name), length(email)) <= 255
        AND coalesce(length(phone_number), 0) <= 20 AND coalesce(length(photo_path), 0) <= 500
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1
), good_product AS (
    SELECT * FROM tracked_product WHERE length(product_name) <= 255
    QUALIFY row_number() OVER (PARTITION BY product_link ORDER BY tracked_product_id) = 1
), good_search AS (SELECT * FROM product_search WHERE length(searched_product_name) <= 255),
counts AS (
    SELECT 'profile' AS table_name, (SELECT count(*) FROM good_profile) AS kept, (SELECT count(*) FROM profile) AS total
    UNION ALL SELECT 'tracked_product', (SELECT count(*) FROM good_product), (SELECT count(*) FROM tracked_product)
    UNION ALL SELECT 'product_search', (SELECT count(*) FROM good_search), (SELECT count(*) FROM product_search)
    UNION ALL SELECT 'user_session', (SELECT count(*) FROM user_session WHERE length(username) <= 255), (SELECT count(*) FROM user_session)
    UNION ALL SELECT 'scraped_product', (SELECT count(*) FROM scraped_product SEMI JOIN good_search USING (product_search_id)
        WHERE coalesce(length(name), 0) <= 255 AND length(filters) <= 50), (SELECT count(*) FROM scraped_product)
    UNION ALL SELECT 'price_history', (SELECT count(*) FROM price_history SEMI JOIN good_product USING (tracked_product_id)), (SELECT count(*) FROM price_history)
    UNION ALL SELECT 'watchlist', (SELECT count(*) FROM watchlist SEMI JOIN good_product USING (tracked_product_id) SEMI JOIN good_profile USING (user_id)),
        (SELECT count(*) FROM watchlist)
)
SELECT table_name, kept, total - kept AS refused FROM counts
