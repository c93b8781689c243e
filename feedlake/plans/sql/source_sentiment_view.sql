-- uses: source_daily, build_source_dim
SELECT date, source_id, source_name, fact.* EXCLUDE (date, source_id, date_source)
FROM source_daily fact LEFT JOIN build_source_dim USING (source_id)
