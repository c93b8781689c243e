-- uses: _deliveries
WITH links AS (
    SELECT source, count(*) AS deliveries, count(DISTINCT [title, summary_html]) AS texts,
           count(*) OVER (PARTITION BY link) AS sources
    FROM _deliveries
    WHERE link IS NOT NULL
    GROUP BY source, link
)
SELECT source, sum(deliveries)::BIGINT AS delivery_count, count(*) AS link_count,
       count(*) FILTER (deliveries > 1) AS repeated_links, count(*) FILTER (texts > 1) AS edited_links,
       count(*) FILTER (sources > 1) AS shared_links, max(deliveries) AS max_deliveries
FROM links
GROUP BY source
