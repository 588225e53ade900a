-- Whole price history per product, newest first.
SELECT tracked_product_id, CAST(count(*) AS BIGINT) AS n,
       list({'price': price, 'recorded_at': recorded_at}
            ORDER BY recorded_at DESC NULLS FIRST, price_history_id DESC) AS history
FROM price_history GROUP BY tracked_product_id
