-- uses: _deliveries
SELECT source, count(*) AS delivery_count, count(*) - count(published) AS missing_count,
       count(published) - count(stated_at) AS invalid_count,
       min(published) FILTER (stated_at IS NULL) AS invalid_example,
       count(*) FILTER (stated_at > load_timestamp) AS future_count,
       count(*) FILTER (stated_at < load_timestamp - INTERVAL 720 HOUR) AS old_count,
       count(*) FILTER (stated_local::DATE <> timezone('UTC', stated_at)::DATE) AS other_day_count
FROM _deliveries
GROUP BY source
