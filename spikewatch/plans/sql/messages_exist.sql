-- Whether each requested message id is already stored.
SELECT r.message_id, EXISTS (SELECT 1 FROM messages m WHERE m.message_id = r.message_id) AS stored
FROM (SELECT DISTINCT requested AS message_id FROM landed_pages WHERE kind = 'message' AND requested IS NOT NULL) r
