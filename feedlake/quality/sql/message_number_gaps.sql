WITH counters AS (
    SELECT *, try_cast(regexp_extract(try_cast(body AS JSON) ->> '$.msg_id', '^\d{1,18}$') AS BIGINT) AS counter
    FROM queue_messages
), steps AS (
    SELECT *, counter - lag(counter IGNORE NULLS) OVER (PARTITION BY queue_name ORDER BY message_no) AS step
    FROM counters
)
SELECT queue_name, count(*) AS message_count, count(*) - count(counter) AS unnumbered_count,
       count(*) FILTER (step = 0) AS resend_count, count(*) FILTER (step < 0) AS restart_count,
       count(*) FILTER (step > 1) AS gap_count, coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS lost_count
FROM steps
GROUP BY queue_name
