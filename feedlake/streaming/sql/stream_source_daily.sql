-- uses: source_daily
SELECT * EXCLUDE (date_source) FROM source_daily
