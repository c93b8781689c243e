-- uses: _scored
WITH points AS (
    SELECT source_id, tone, (SELECT timezone('UTC', max(load_timestamp))::DATE FROM feed_staging) AS today, date
    FROM _scored
), lines AS (
    SELECT source_id, today, count(*) AS article_count,
           regr_slope(tone, date - today) AS slope, regr_intercept(tone, date - today) AS intercept
    FROM points
    WHERE source_id IS NOT NULL AND today - date BETWEEN 0 AND 27
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT date) >= 2
)
SELECT source_id, today + ahead::INT AS forecast_date, article_count, slope,
       greatest(-1, least(1, intercept + slope * ahead)) AS forecast_net
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM lines)
