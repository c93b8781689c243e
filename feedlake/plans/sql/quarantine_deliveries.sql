-- uses: _deliveries
SELECT id, rss_entry, load_timestamp, feed_url,
       CASE WHEN json_type(entry) = 'OBJECT'
            THEN if(link IS NULL, ['null_link'], []) || if(title IS NULL, ['null_title'], [])
                 || if(source IS NULL, ['null_source'], [])
            ELSE ['no_entry']
       END AS reasons
FROM _deliveries
WHERE len(reasons) > 0
