,
med_long AS (
  SELECT 'views' AS metric, CAST(views AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'likes' AS metric, CAST(likes AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'dislikes' AS metric, CAST(dislikes AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'comments_added' AS metric, CAST(comments_added AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'shares' AS metric, CAST(shares AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'subscribers_gained' AS metric, CAST(subscribers_gained AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'subscribers' AS metric, CAST(subscribers AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'rpm_in_usd' AS metric, CAST(rpm_in_usd AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'average_percentage_viewed' AS metric, CAST(average_percentage_viewed AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'impressions' AS metric, CAST(impressions AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'impressions_click_through_rate' AS metric, CAST(impressions_click_through_rate AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'watch_time_in_hours' AS metric, CAST(watch_time_in_hours AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'average_duration_in_sec' AS metric, CAST(average_duration_in_sec AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'engagement_ratio' AS metric, CAST(engagement_ratio AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'views_per_sub_gained' AS metric, CAST(views_per_sub_gained AS DOUBLE) AS value, video_publish_time FROM videos
),
med AS (
  SELECT metric,
         quantile_cont(value, 0.5) FILTER (WHERE video_publish_time >= (SELECT cutoff_6_months FROM anchor)) AS median_6_months,
         quantile_cont(value, 0.5) FILTER (WHERE video_publish_time >= (SELECT cutoff_12_months FROM anchor)) AS median_12_months
  FROM med_long GROUP BY metric
)
SELECT metric, median_6_months, median_12_months FROM med
