-- Calendar columns of each date.
SELECT id, budget_id, date,
       CAST(date_trunc('month', date) AS DATE) AS first_day_of_month,
       CAST(date_trunc('week', date) AS DATE) AS first_day_of_week,
       strftime(date, '%Y-%m') AS year_month,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, rpad(dayname(date), 9, ' ') AS day_of_week
FROM ledger_txns
