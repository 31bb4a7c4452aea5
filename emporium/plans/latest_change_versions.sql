SELECT l.*, v.versions
FROM order_updates_latest l
JOIN (SELECT id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM order_updates) GROUP BY id) v ON v.id = l.id
