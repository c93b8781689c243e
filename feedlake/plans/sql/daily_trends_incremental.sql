-- uses: _run_trends
SELECT * RENAME (run AS stored_in_run)
FROM _run_trends this
WHERE run = 1 OR date > (SELECT coalesce(max(date), '1900-01-01') FROM _run_trends WHERE run < this.run)
