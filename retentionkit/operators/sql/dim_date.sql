-- Calendar 2015-01-01 .. 2029-12-31 with its attributes.
SELECT CAST(d AS DATE) AS date_day,
       CAST(isodow(d) AS BIGINT) AS day_of_week,
       dayname(d) AS day_name,
       isodow(d) IN (6, 7) AS is_weekend,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(d) AS DATE) AS month_end_date,
       monthname(d) AS month_name,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(year(d) AS BIGINT) AS year_number
FROM range(DATE '2015-01-01', DATE '2030-01-01', INTERVAL 1 DAY) t(d)
