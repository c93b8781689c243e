-- uses: build_clean, build_source_dim, build_date_dim, build_events, daily_trends, overall_daily
WITH nulls AS (
    UNPIVOT (
        SELECT 'build_clean' AS table_name, count(*) - count(COLUMNS('^(clean_id|link|published_at|title)$')) AS '\1'
        FROM build_clean
        UNION ALL BY NAME
        SELECT 'build_source_dim' AS table_name, count(*) - count(COLUMNS('^(source_id|source_name)$')) AS '\1'
        FROM build_source_dim
        UNION ALL BY NAME
        SELECT 'build_date_dim' AS table_name, count(*) - count(COLUMNS('^(date_key|full_date)$')) AS '\1'
        FROM build_date_dim
        UNION ALL BY NAME
        SELECT 'build_events' AS table_name,
               count(*) - count(COLUMNS('^(event_id|source_id|date_key|published_at|load_timestamp)$')) AS '\1'
        FROM build_events
        UNION ALL BY NAME
        SELECT 'daily_trends' AS table_name, count(*) - count(COLUMNS('^(date|.*_count)$')) AS '\1'
        FROM daily_trends
        UNION ALL BY NAME
        SELECT 'overall_daily' AS table_name, count(*) - count(COLUMNS('^(date|source_id|total_count)$')) AS '\1'
        FROM overall_daily
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE failures
), histograms (table_name, column_name, copies) AS (
    SELECT 'build_clean', 'clean_id', map_values(histogram(clean_id)) FROM build_clean
    UNION ALL SELECT 'build_clean', 'link', map_values(histogram(link)) FROM build_clean
    UNION ALL SELECT 'build_source_dim', 'source_id', map_values(histogram(source_id)) FROM build_source_dim
    UNION ALL SELECT 'build_date_dim', 'date_key', map_values(histogram(date_key)) FROM build_date_dim
    UNION ALL SELECT 'build_events', 'event_id', map_values(histogram(event_id)) FROM build_events
    UNION ALL SELECT 'daily_trends', 'date', map_values(histogram(date)) FROM daily_trends
), results AS (
    SELECT table_name, column_name, 'not_null' AS check_name, failures FROM nulls
    UNION ALL
    SELECT table_name, column_name, 'unique', coalesce(len([n FOR n IN copies IF n > 1]), 0) FROM histograms
    UNION ALL
    SELECT 'build_events', 'source_id', 'relationships', count(source_id)
    FROM build_events ANTI JOIN build_source_dim USING (source_id)
    UNION ALL
    SELECT 'build_events', 'date_key', 'relationships', count(date_key)
    FROM build_events ANTI JOIN build_date_dim USING (date_key)
)
SELECT *, failures = 0 AS passed FROM results
