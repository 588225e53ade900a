-- Valid requests whose key has no cached offer.
WITH r AS (
  SELECT request_id, lower(regexp_replace(product_search, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term,
         coalesce(filters, 'relevance') AS filters, CAST(coalesce(page_number, 1) AS INTEGER) AS page_number
  FROM search_request
  WHERE filters IS NULL OR filters IN ('price-asc', 'price-desc', 'relevance', 'rating-asc', 'rating-desc'))
SELECT r.* FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM scraped_product p JOIN product_search s USING (product_search_id)
  WHERE s.searched_product_name = r.term AND p.page_number = r.page_number AND p.filters = r.filters)
