-- uses: _run_events
SELECT * EXCLUDE (run) FROM _run_events WHERE run = 3
