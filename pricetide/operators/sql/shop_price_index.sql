-- Price level of each shop by week: every product priced week by week, and compared with itself.
WITH shop AS (
    SELECT tracked_product_id, coalesce(
        (SELECT source FROM store_source WHERE platform = 'odoo' AND regexp_matches(product_link, host_pattern)),
        (SELECT source FROM store_source WHERE platform = 'json' AND regexp_matches(product_link, host_pattern)),
        (SELECT source FROM store_source WHERE platform = 'woo')) AS source
    FROM tracked_product
), counted AS (
    SELECT source, tracked_product_id, CAST(date_trunc('week', recorded_at) AS DATE) AS week, price, recorded_at, price_history_id
    FROM price_history JOIN shop USING (tracked_product_id) WHERE price > 0 AND recorded_at IS NOT NULL
), seen AS (
    SELECT source, tracked_product_id, week, price FROM counted
    QUALIFY row_number() OVER (PARTITION BY tracked_product_id, week ORDER BY recorded_at DESC, price_history_id DESC) = 1
), weeks AS (
    SELECT source, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM counted), INTERVAL 7 DAY)) AS DATE) AS week FROM counted GROUP BY source
), filled AS (
    SELECT w.source, w.week, s.tracked_product_id, arg_max(s.price, s.week) AS price
    FROM weeks w JOIN seen s ON s.source = w.source AND s.week <= w.week GROUP BY ALL
), ratios AS (
    SELECT now.source, now.week, count(*) AS products, avg(ln(CAST(now.price AS DOUBLE) / CAST(old.price AS DOUBLE))) AS change
    FROM filled now LEFT JOIN filled old ON old.tracked_product_id = now.tracked_product_id AND old.week = now.week - 7
    GROUP BY ALL
)
SELECT source, week, products, 100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY source ORDER BY week)) AS price_index FROM ratios
