-- Platform whose extractor reads each tracked product's link: Odoo pattern first, then JSON, else WooCommerce.
WITH o AS (SELECT host_pattern AS p, source FROM store_source WHERE platform = 'odoo'),
     j AS (SELECT host_pattern AS p, source FROM store_source WHERE platform = 'json'),
     w AS (SELECT source FROM store_source WHERE platform = 'woo'),
     r AS (
       SELECT t.tracked_product_id,
              CASE WHEN regexp_matches(t.product_link, (SELECT p FROM o)) THEN 'odoo'
                   WHEN regexp_matches(t.product_link, (SELECT p FROM j)) THEN 'json'
                   ELSE 'woo' END AS platform
       FROM tracked_product t)
SELECT r.tracked_product_id, r.platform, s.source
FROM r JOIN store_source s ON s.platform = r.platform
