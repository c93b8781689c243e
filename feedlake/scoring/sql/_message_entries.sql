-- The entry of each queue message that has one.
SELECT message_no, queue_name, received_at,
       entry ->> '$.link' AS link, entry ->> '$.source' AS source, entry ->> '$.title' AS title,
       regexp_replace(entry ->> '$.summary', '<[^>]+>', '', 'g') AS summary, entry ->> '$.published' AS published
FROM (SELECT *, try_cast(body AS JSON) -> '$.rss_entry' AS entry FROM queue_messages)
WHERE json_type(entry) = 'OBJECT'
