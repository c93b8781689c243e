-- uses: daily_trends_incremental, daily_trends
SELECT date, coalesce(s.total_count, 0) AS stored_count, coalesce(t.total_count, 0) AS true_count,
       true_count - stored_count AS missing_count,
       s.negative_pct AS stored_negative_pct, t.negative_pct AS true_negative_pct,
       CASE WHEN s.total_count IS NULL THEN 'absent'
            WHEN t.total_count IS NULL THEN 'extra'
            WHEN (s.positive_count, s.neutral_count, s.negative_count)
                 = (t.positive_count, t.neutral_count, t.negative_count)
            THEN 'equal'
            ELSE 'stale'
       END AS status
FROM daily_trends_incremental s FULL JOIN daily_trends t USING (date)
