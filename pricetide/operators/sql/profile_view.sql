-- Public profile fields.
SELECT user_id, username, coalesce(full_name, '') AS full_name, coalesce(email, '') AS email,
       coalesce(phone_number, '') AS phone_number,
       CASE WHEN photo_path IS NOT NULL AND photo_path <> '' THEN '/uploads/avatars/' || photo_path END AS photo_url
FROM profile
