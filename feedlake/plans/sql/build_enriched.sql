-- uses: _run_enriched
SELECT * EXCLUDE (run) FROM _run_enriched WHERE run = 3
