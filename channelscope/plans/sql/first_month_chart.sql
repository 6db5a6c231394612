, points AS (
  SELECT '20th Percentile' AS line, NULL AS video, days_published, cum_p20_views AS cum_views FROM bands
  UNION ALL SELECT '50th Percentile', NULL, days_published, cum_median_views FROM bands
  UNION ALL SELECT '80th Percentile', NULL, days_published, cum_p80_views FROM bands
  UNION ALL SELECT 'Current Video', video, days_published, cum_views FROM comparison
)
SELECT line, video, row_number() OVER (PARTITION BY line, video ORDER BY days_published) AS position, days_published, cum_views
FROM points
