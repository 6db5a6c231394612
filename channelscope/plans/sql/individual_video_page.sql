,
chosen AS (
  SELECT video_title AS title FROM videos ORDER BY video_publish_time DESC NULLS LAST, video ASC LIMIT 1
),
own AS (
  SELECT * FROM aged WHERE daily_title = (SELECT title FROM chosen) AND in_first_month
)
SELECT o.external_video_id AS video, (SELECT title FROM chosen) AS video_title, o.days_published, o.views,
       sum(o.views) OVER (PARTITION BY o.external_video_id ORDER BY o.days_published
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_views,
       b.cum_p20_views, b.cum_median_views, b.cum_p80_views
FROM own o LEFT JOIN bands b USING (days_published)
