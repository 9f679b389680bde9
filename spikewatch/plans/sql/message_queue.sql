-- Ids from the smallest stored message id through the next 1,000 that are not stored.
SELECT g.message_id
FROM (SELECT MIN(message_id) AS lo FROM messages) b,
     LATERAL (SELECT range AS message_id FROM range(b.lo, b.lo + 1001)) g
WHERE g.message_id NOT IN (SELECT message_id FROM messages)
