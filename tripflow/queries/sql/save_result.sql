SELECT strftime(period - INTERVAL 2 DAY, '%Y-%m-%d') AS week_key, * FROM ${weekly_totals}
