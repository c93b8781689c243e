-- uses: _run_source_daily
SELECT * RENAME (run AS stored_in_run)
FROM _run_source_daily this
WHERE run = 1
   OR date_source > (SELECT coalesce(max(date_source), '1900-01-01_0') FROM _run_source_daily WHERE run < this.run)
