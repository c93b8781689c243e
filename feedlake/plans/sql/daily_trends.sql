-- uses: _run_trends
SELECT * EXCLUDE (run) FROM _run_trends WHERE run = 3
