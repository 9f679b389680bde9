-- Stored posts that break a declared limit, with the first failing rule.
SELECT symbol_id, post_number,
       CASE WHEN length(subject) > 255 THEN 'long_subject'
            WHEN length(username) > 100 THEN 'long_username'
            ELSE 'null_time' END AS reason
FROM posts
WHERE length(subject) > 255 OR length(username) > 100
   OR (post_time IS NULL AND COALESCE(subject, '') <> '<del>')
