-- uses: _run_enriched
SELECT * RENAME (run AS first_run) FROM _run_enriched QUALIFY run = min(run) OVER (PARTITION BY event_id)
