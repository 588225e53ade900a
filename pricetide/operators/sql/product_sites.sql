-- Short site label of every tracked product link.
SELECT t.tracked_product_id, regexp_replace(lower(regexp_replace(regexp_replace(regexp_extract(coalesce(t.product_link, ''), '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':.*$', '')), '^www\.', '') AS source_site FROM tracked_product t
