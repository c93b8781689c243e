-- uses: upsert_events, build_events
SELECT s.event_id, s.link, s.published_at, s.last_run,
       c.event_id AS current_event_id, c.published_at AS current_published_at,
       if(s.published_at = s.load_timestamp OR c.published_at = c.load_timestamp, 'load_time_fallback', 'republished')
            AS cause
FROM upsert_events s LEFT JOIN build_events c ON s.link IS NOT DISTINCT FROM c.link
WHERE s.event_id NOT IN (SELECT event_id FROM build_events)
