-- Normalised search requests.
SELECT request_id, user_id,
       lower(regexp_replace(product_search, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term,
       coalesce(filters, 'relevance') AS filters,
       CAST(coalesce(page_number, 1) AS INTEGER) AS page_number,
       filters IS NULL OR filters IN ('price-asc', 'price-desc', 'relevance', 'rating-asc', 'rating-desc') AS valid
FROM search_request
