SELECT 'videos' AS table_name, (SELECT count(*) FROM video_totals) AS rows_read, (SELECT count(*) FROM videos) AS rows_kept,
       (SELECT count(*) FROM vt_final WHERE reason IS NOT NULL) AS rows_quarantined
UNION ALL
SELECT 'audience', (SELECT count(*) FROM audience_splits), (SELECT count(*) FROM audience), 0
UNION ALL
SELECT 'daily', (SELECT count(*) FROM daily_performance), (SELECT count(*) FROM daily),
       (SELECT count(*) FROM daily_typed WHERE parsed_date IS NULL)
UNION ALL
SELECT 'comments', (SELECT count(*) FROM video_comments), (SELECT count(*) FROM comments), 0
