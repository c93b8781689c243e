-- uses: _scored
SELECT d.source_id, d.date,
       count(*) FILTER (a.date = d.date) AS day_count, count(*) FILTER (d.date - a.date < 7) AS week_count,
       avg(tone) FILTER (d.date - a.date < 7) AS week_net, avg(tone) FILTER (d.date - a.date >= 7) AS previous_net,
       week_net - previous_net AS net_change
FROM (SELECT DISTINCT source_id, date FROM _scored) d
JOIN _scored a ON a.source_id IS NOT DISTINCT FROM d.source_id AND d.date - a.date BETWEEN 0 AND 13
GROUP BY d.source_id, d.date
