-- rank_by_trend: base CTEs from series_base.sql
SELECT location, slope, rank FROM ranked
