-- uses: _run_source_daily
SELECT * EXCLUDE (run) FROM _run_source_daily WHERE run = 3
