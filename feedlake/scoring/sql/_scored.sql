-- All articles with their scores, labels and tone.
-- uses: _run_scored
SELECT * FROM _run_scored WHERE run = 3
