-- uses: _deliveries
WITH articles AS (
    SELECT cycle, link, source, epoch_ms(published_at) AS published, published_local::DATE AS date,
           date || '_' || md5(source) AS date_source
    FROM _deliveries
    JOIN (VALUES (1, TIMESTAMPTZ '2024-03-01 00:00:00+00'), (2, 'infinity')) cycles (cycle, cutoff)
      ON load_timestamp < cutoff
    WHERE link IS NOT NULL AND title IS NOT NULL AND source IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cycle, link ORDER BY load_timestamp DESC, id DESC NULLS LAST, rss_entry DESC) = 1
), marked AS (
    SELECT *,
           cycle = 1 OR date > coalesce(max(date) FILTER (cycle = 1) OVER (), '1900-01-01') AS in_trends,
           cycle = 1 OR date_source > coalesce(max(date_source) FILTER (cycle = 1) OVER (), '1900-01-01_0') AS in_daily
    FROM articles
), calendar AS (
    SELECT cycle, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM articles GROUP BY cycle
), sizes AS (
    SELECT this,
           (SELECT count(*) FROM _deliveries
            WHERE link IS NOT NULL AND title IS NOT NULL AND source IS NOT NULL
              AND (this = 2 OR load_timestamp < '2024-03-01 00:00:00+00')) AS base,
           count(*) FILTER (cycle = this) AS clean,
           count(DISTINCT source) AS sources,
           (SELECT count(DISTINCT day) FROM calendar WHERE cycle <= this) AS days,
           count(DISTINCT link || '-' || published) AS events,
           count(DISTINCT date) FILTER (in_trends) AS trend_rows, count(*) FILTER (in_trends) AS trend_articles,
           count(DISTINCT date_source) FILTER (in_daily) AS daily_rows, count(*) FILTER (in_daily) AS daily_articles
    FROM (VALUES (1), (2)) cycles (this) LEFT JOIN marked ON cycle <= this
    GROUP BY this
)
SELECT this AS cycle, position, stage, 'passed' AS status, row_count, article_count
FROM sizes, LATERAL (
    VALUES (1, 'build_base', base, NULL), (2, 'build_clean', clean, NULL), (3, 'build_source_dim', sources, NULL),
           (4, 'build_date_dim', days, NULL), (5, 'build_events', events, NULL), (6, 'build_enriched', events, NULL),
           (7, 'score_sentiment', events, NULL), (8, 'daily_trends', trend_rows, trend_articles),
           (9, 'source_daily', daily_rows, daily_articles), (10, 'source_sentiment_view', daily_rows, daily_articles),
           (11, 'overall_daily', daily_rows, daily_articles)
) stages (position, stage, row_count, article_count)
