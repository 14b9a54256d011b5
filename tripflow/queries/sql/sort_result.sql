SELECT * FROM ${weekly_totals} ORDER BY period
