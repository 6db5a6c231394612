, latest AS (SELECT max("date") AS day FROM daily),
ends AS (
  SELECT c.video, any_value(v.video_title) AS video_title, any_value(v.video_publish_time) AS publish_date,
         arg_max(c.cum_views, c.days_published) FILTER (WHERE c.days_published <= 6) AS week_views,
         CASE WHEN any_value(v.video_publish_time) + 30 <= (SELECT day FROM latest)
              THEN arg_max(c.cum_views, c.days_published) END AS month_views
  FROM comparison c JOIN videos v USING (video)
  GROUP BY c.video
),
growth AS (
  SELECT median(month_views / week_views) AS growth
  FROM ends WHERE week_views > 0 AND month_views IS NOT NULL AND publish_date >= (SELECT cutoff_12_months FROM anchor)
)
SELECT video, video_title, publish_date, week_views, growth, week_views * growth AS forecast_views, month_views,
       month_views / nullif(week_views * growth, 0) AS outcome
FROM ends, growth
WHERE week_views IS NOT NULL AND publish_date + 6 <= (SELECT day FROM latest)
