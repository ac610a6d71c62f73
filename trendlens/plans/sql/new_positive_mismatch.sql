-- new_positive_mismatch: base CTEs from feed_base.sql
SELECT d.file, d.report_date, d.new_positive, d.total_cases - p.total_cases AS expected, p.total_cases AS previous_total
FROM daily d JOIN daily p ON p.file = d.file AND p.report_date = d.report_date - 1
WHERE d.new_positive IS DISTINCT FROM d.total_cases - p.total_cases
