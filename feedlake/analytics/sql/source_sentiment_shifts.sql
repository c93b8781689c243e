-- uses: _scored
SELECT source_id, d.date AS shift_date,
       count(*) FILTER (a.date < d.date) AS before_count, count(*) FILTER (a.date >= d.date) AS after_count,
       avg(tone) FILTER (a.date < d.date) AS before_net, avg(tone) FILTER (a.date >= d.date) AS after_net,
       (after_net - before_net) ** 2 * before_count * after_count / count(*) AS strength
FROM (SELECT DISTINCT source_id, date FROM _scored) d JOIN _scored a USING (source_id)
GROUP BY source_id, d.date
HAVING least(before_count, after_count) >= 10
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY round(strength, 10) DESC, d.date) = 1
