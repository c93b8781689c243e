-- uses: _articles
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
       quarter(full_date)::INT AS quarter, (dayofweek(full_date) + 1)::INT AS day_of_week,
       isodow(full_date) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS full_date FROM _articles)
