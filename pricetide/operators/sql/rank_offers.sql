-- Each cached result set ranked by its own sort mode.
SELECT scraped_product_id, product_search_id, page_number, filters,
       CAST(row_number() OVER (
         PARTITION BY product_search_id, page_number, filters
         ORDER BY CASE WHEN filters = 'price-asc' THEN price END ASC NULLS LAST,
                  CASE WHEN filters = 'price-desc' THEN price END DESC NULLS FIRST,
                  CASE WHEN filters = 'rating-asc' THEN rating END ASC NULLS LAST,
                  CASE WHEN filters = 'rating-desc' THEN rating END DESC NULLS FIRST,
                  source_rank, position, scraped_product_id) AS INTEGER) AS rank
FROM scraped_product
