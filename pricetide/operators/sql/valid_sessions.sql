-- Sessions valid at 2026-12-01 00:00.
SELECT * FROM user_session WHERE expired_at >= TIMESTAMP '2026-12-01 00:00:00'
