-- uses: quality_report, build_base, build_source_dim, build_date_dim, daily_trends, source_daily
WITH stages (position, stage, row_count) AS (
    VALUES (1, 'build_base', (SELECT count(*) FROM build_base)),
           (2, 'build_clean', (SELECT count(*) FROM _articles)),
           (3, 'build_source_dim', (SELECT count(*) FROM build_source_dim)),
           (4, 'build_date_dim', (SELECT count(*) FROM build_date_dim)),
           (5, 'build_events', (SELECT count(*) FROM _articles)),
           (6, 'build_enriched', (SELECT count(*) FROM _articles)),
           (7, 'score_sentiment', (SELECT count(*) FROM _articles)),
           (8, 'daily_trends', (SELECT count(*) FROM daily_trends)),
           (9, 'source_daily', (SELECT count(*) FROM source_daily)),
           (10, 'source_sentiment_view', (SELECT count(*) FROM source_daily)),
           (11, 'overall_daily', (SELECT count(*) FROM source_daily))
), checked AS (
    SELECT *, coalesce(position > min(position) FILTER (failed > 0) OVER (), false) AS skipped
    FROM (SELECT *, (SELECT count(*) FROM quality_report WHERE table_name = stage AND NOT passed) AS failed FROM stages)
)
SELECT position, stage, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, failed)::INT AS failed_checks
FROM checked
