WITH ordered AS (
    SELECT *, row_number() OVER w AS n, lag(price) OVER w AS before FROM price_history
    WINDOW w AS (PARTITION BY tracked_product_id ORDER BY recorded_at NULLS LAST, price_history_id)
), marked AS (
    SELECT *, sum(CASE WHEN before = price THEN 0 ELSE 1 END) OVER (PARTITION BY tracked_product_id ORDER BY n) AS period
    FROM ordered
), periods AS (
    SELECT tracked_product_id, period, any_value(price) AS price, first(price_history_id ORDER BY n) AS first_price_history_id,
           first(recorded_at ORDER BY n) AS valid_from, count(*) AS observations
    FROM marked GROUP BY tracked_product_id, period
)
SELECT tracked_product_id, period::BIGINT AS period, price, first_price_history_id, valid_from,
       lead(valid_from) OVER (PARTITION BY tracked_product_id ORDER BY period) AS valid_to, observations
FROM periods
