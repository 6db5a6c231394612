,
med_long AS (
  SELECT 'views' AS metric, CAST(views AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'likes' AS metric, CAST(likes AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'subscribers' AS metric, CAST(subscribers AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'shares' AS metric, CAST(shares AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'comments_added' AS metric, CAST(comments_added AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'rpm_in_usd' AS metric, CAST(rpm_in_usd AS DOUBLE) AS value, video_publish_time FROM videos
  UNION ALL SELECT 'average_percentage_viewed' AS metric, CAST(average_percentage_viewed AS DOUBLE) AS value, video_publish_time FROM videos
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

SELECT metric, CASE metric WHEN 'views' THEN 'Views' WHEN 'likes' THEN 'Likes' WHEN 'subscribers' THEN 'Subscribers' WHEN 'shares' THEN 'Shares' WHEN 'comments_added' THEN 'Comments' WHEN 'rpm_in_usd' THEN 'Rpm In USD' WHEN 'average_percentage_viewed' THEN 'Avg. % Viewed' WHEN 'average_duration_in_sec' THEN 'Avg. Duration In Sec' WHEN 'engagement_ratio' THEN 'Engagement Ratio' WHEN 'views_per_sub_gained' THEN 'Views Per Sub Gained' END AS label,
       median_6_months AS median_recent, median_12_months AS median_baseline,
       CASE WHEN median_6_months IS NULL THEN NULL
            WHEN isinf(median_6_months) THEN median_6_months
            ELSE round_even(median_6_months * 10, 0) / 10 END AS value,
       CASE WHEN median_6_months IS NULL OR median_12_months IS NULL OR isnan((CAST(median_6_months AS DOUBLE) - median_12_months)) THEN NULL WHEN median_12_months = 0 THEN CASE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) > 0 THEN 'inf'::DOUBLE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months) THEN NULL ELSE (CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months END AS delta,
       CASE WHEN (CASE WHEN median_6_months IS NULL OR median_12_months IS NULL OR isnan((CAST(median_6_months AS DOUBLE) - median_12_months)) THEN NULL WHEN median_12_months = 0 THEN CASE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) > 0 THEN 'inf'::DOUBLE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months) THEN NULL ELSE (CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months END) IS NULL THEN NULL
            ELSE printf('%.2f%%', (CASE WHEN median_6_months IS NULL OR median_12_months IS NULL OR isnan((CAST(median_6_months AS DOUBLE) - median_12_months)) THEN NULL WHEN median_12_months = 0 THEN CASE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) > 0 THEN 'inf'::DOUBLE WHEN (CAST(median_6_months AS DOUBLE) - median_12_months) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months) THEN NULL ELSE (CAST(median_6_months AS DOUBLE) - median_12_months) / median_12_months END) * 100) END AS delta_pct
FROM med
