-- uses: _run_trends
WITH changes AS (
    SELECT date, positive_count, neutral_count, negative_count, run FROM _run_trends
    EXCEPT
    SELECT date, positive_count, neutral_count, negative_count, run + 1 FROM _run_trends
)
SELECT * EXCLUDE (run)
FROM _run_trends JOIN (SELECT date, max(run) AS changed_in_run FROM changes GROUP BY date) USING (date)
WHERE run = 3
