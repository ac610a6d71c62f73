-- next_day_pairs: base CTEs from feed_base.sql
SELECT d.file, d.report_date, d.recovered, d.swabs, n.recovered AS next_recovered, n.swabs AS next_swabs
FROM daily d LEFT JOIN daily n ON n.file = d.file AND n.report_date = d.report_date + 1
