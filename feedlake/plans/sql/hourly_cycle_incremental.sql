-- uses: hourly_cycle_rerun
SELECT * FROM hourly_cycle_rerun
