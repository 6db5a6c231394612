,
ret AS (
  SELECT a.days_published, d.average_view_percentage, d.average_watch_time
  FROM daily d
  JOIN (SELECT external_video_id, "date", days_published, in_cohort, in_first_month FROM aged) a
    ON a.external_video_id = d.external_video_id AND a."date" = d."date"
  WHERE a.in_cohort AND a.in_first_month
)
SELECT days_published, quantile_cont(average_view_percentage, 0.5) AS median_view_percentage,
       quantile_cont(average_watch_time, 0.5) AS median_watch_time
FROM ret GROUP BY days_published
