SELECT date, CAST(year AS INTEGER) AS year, CAST(month_number AS INTEGER) AS month_number, month, year_month, quarter
FROM calendar
