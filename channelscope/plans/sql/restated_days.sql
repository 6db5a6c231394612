,
per_file AS (
  SELECT external_video_id, "date", export_id, extracted_at, max(views) AS views
  FROM daily_parsed GROUP BY ALL
),
per_day AS (
  SELECT external_video_id, "date", count(*) AS files,
         arg_min_null(views, (extracted_at, export_id)) AS first_views,
         arg_max_null(views, (extracted_at, export_id)) AS final_views
  FROM per_file GROUP BY ALL
)
SELECT *, first_views IS DISTINCT FROM final_views AS changed FROM per_day
WHERE files >= 2 AND first_views IS DISTINCT FROM final_views
