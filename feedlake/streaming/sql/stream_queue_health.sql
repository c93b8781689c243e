-- uses: _message_entries, _published_times
SELECT q.queue_name, to_timestamp(floor(epoch(q.received_at) / 900) * 900) AS window_start,
       count(*) AS message_count, count(*) - count(e.message_no) AS broken_count,
       count(e.message_no) - count(link) AS null_link_count,
       count(e.message_no) - count(title) AS null_title_count,
       count(e.message_no) - count(source) AS null_source_count,
       count(e.message_no) - count(stated_at) AS bad_time_count,
       broken_count + null_link_count + null_title_count + null_source_count > 0 AS would_stop_cycle
FROM queue_messages q
LEFT JOIN _message_entries e ON e.message_no = q.message_no
LEFT JOIN _published_times USING (published)
GROUP BY q.queue_name, window_start
