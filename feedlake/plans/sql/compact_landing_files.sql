WITH files AS (
    SELECT DISTINCT file_path, timezone('UTC', landed_at)::DATE AS load_date,
           if(json_type(try_cast(file_text AS JSON)) = 'ARRAY', try_cast(file_text AS JSON), NULL) AS messages
    FROM landing_files
)
SELECT load_date, count(*) AS source_files, count(*) - count(messages) AS skipped_files,
       coalesce(sum(json_array_length(messages)), 0)::BIGINT AS message_count,
       list_unique(flatten(list(messages ->> '$[*].rss_entry.link')))::BIGINT AS link_count
FROM files
GROUP BY load_date
