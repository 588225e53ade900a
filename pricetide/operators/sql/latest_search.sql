-- Newest search row per term.
SELECT searched_product_name, product_search_id, created_at, n_searches FROM (
  SELECT *, row_number() OVER (PARTITION BY searched_product_name
                               ORDER BY created_at DESC NULLS FIRST, product_search_id DESC) AS rn,
         count(*) OVER (PARTITION BY searched_product_name) AS n_searches
  FROM product_search) WHERE rn = 1
