SELECT video, video_title, days_published AS last_day, cum_views, band, days_published = 30 AS reached_day_30
FROM (SELECT *, row_number() OVER (PARTITION BY video ORDER BY days_published DESC) AS rn FROM positioned)
WHERE rn = 1
