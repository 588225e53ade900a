-- Watched products per profile row, zero included.
SELECT p.user_id, CAST(count(w.user_id) AS BIGINT) AS total_tracked
FROM profile p LEFT JOIN watchlist w USING (user_id) GROUP BY p.user_id
