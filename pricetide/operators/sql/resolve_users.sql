-- Valid sessions mapped to their users.
SELECT s.session_id, p.user_id, p.username
FROM user_session s JOIN profile p ON p.username = s.username
WHERE s.expired_at >= TIMESTAMP '2026-12-01 00:00:00'
