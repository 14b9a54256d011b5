SELECT *, week(period) AS week_number, year(period) AS year FROM ${sum_by_period}
