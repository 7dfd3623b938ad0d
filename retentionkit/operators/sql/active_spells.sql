-- Maximal runs of consecutive covered days per customer (islands over distinct days).
WITH d AS (SELECT DISTINCT customer_id, date_day FROM {{period_day_rows}}),
k AS (
    SELECT customer_id, date_day,
           date_day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY date_day) AS INTEGER) AS island
    FROM d
),
s AS (
    SELECT customer_id, min(date_day) AS spell_start, max(date_day) AS spell_end, count(*) AS spell_days
    FROM k GROUP BY customer_id, island
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY spell_start) AS BIGINT) AS spell_number,
       spell_start, spell_end, spell_days
FROM s
