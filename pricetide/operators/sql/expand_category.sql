-- Category-expanded queries of long-enough searches.
WITH q AS (
  SELECT request_id, regexp_replace(product_search, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS q,
         coalesce(category, 'all') AS category
  FROM search_request)
SELECT request_id,
       CASE WHEN category <> 'all' AND NOT contains(lower(q), category) THEN category || ' ' || q ELSE q END AS query
FROM q WHERE length(q) >= 2
