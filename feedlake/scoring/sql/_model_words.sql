-- The cleaned words of each article and each message, under its event_id or its message_no.
-- uses: _articles, _message_entries
WITH texts AS (
    SELECT event_id AS item, concat(title, ' ', summary) AS text FROM _articles
    UNION ALL
    SELECT message_no::VARCHAR, concat(title, ' ', summary) FROM _message_entries
), spaced AS (
    SELECT item, regexp_replace(lower(text), '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS text FROM texts
)
SELECT item,
       regexp_extract_all(regexp_replace(regexp_replace(text, '(http|www)[^ ]+', '', 'g'), '[^a-z ]', '', 'g'),
            '[a-z]+') AS words
FROM spaced
