-- Cached offers shaped for display.
WITH o AS (
  SELECT *, CASE WHEN link IS NULL OR link = '' THEN '#' ELSE link END AS product_link FROM scraped_product)
SELECT scraped_product_id, coalesce(name, '') AS product_name, coalesce(rating, 0.0) AS rating,
       nullif(price, 0) AS price, product_link, coalesce(image, '') AS image_url,
       coalesce(description, '') AS description,
       regexp_replace(lower(regexp_replace(regexp_replace(regexp_extract(product_link, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS source_site
FROM o
