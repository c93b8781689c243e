-- uses: _run_events
SELECT * RENAME (run AS last_run) FROM _run_events QUALIFY run = max(run) OVER (PARTITION BY event_id)
