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
,
base AS (SELECT max(median_12_months) FILTER (WHERE metric = 'views') AS m_views, max(median_12_months) FILTER (WHERE metric = 'likes') AS m_likes, max(median_12_months) FILTER (WHERE metric = 'dislikes') AS m_dislikes, max(median_12_months) FILTER (WHERE metric = 'comments_added') AS m_comments_added, max(median_12_months) FILTER (WHERE metric = 'shares') AS m_shares, max(median_12_months) FILTER (WHERE metric = 'subscribers_gained') AS m_subscribers_gained, max(median_12_months) FILTER (WHERE metric = 'subscribers') AS m_subscribers, max(median_12_months) FILTER (WHERE metric = 'rpm_in_usd') AS m_rpm_in_usd, max(median_12_months) FILTER (WHERE metric = 'average_percentage_viewed') AS m_average_percentage_viewed, max(median_12_months) FILTER (WHERE metric = 'impressions') AS m_impressions, max(median_12_months) FILTER (WHERE metric = 'impressions_click_through_rate') AS m_impressions_click_through_rate, max(median_12_months) FILTER (WHERE metric = 'watch_time_in_hours') AS m_watch_time_in_hours, max(median_12_months) FILTER (WHERE metric = 'average_duration_in_sec') AS m_average_duration_in_sec, max(median_12_months) FILTER (WHERE metric = 'engagement_ratio') AS m_engagement_ratio, max(median_12_months) FILTER (WHERE metric = 'views_per_sub_gained') AS m_views_per_sub_gained FROM med)
SELECT video, video_title, video_publish_time,
       CASE WHEN views IS NULL OR (SELECT m_views FROM base) IS NULL OR isnan((CAST(views AS DOUBLE) - (SELECT m_views FROM base))) THEN NULL WHEN (SELECT m_views FROM base) = 0 THEN CASE WHEN (CAST(views AS DOUBLE) - (SELECT m_views FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(views AS DOUBLE) - (SELECT m_views FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(views AS DOUBLE) - (SELECT m_views FROM base)) / (SELECT m_views FROM base)) THEN NULL ELSE (CAST(views AS DOUBLE) - (SELECT m_views FROM base)) / (SELECT m_views FROM base) END AS views,
       CASE WHEN likes IS NULL OR (SELECT m_likes FROM base) IS NULL OR isnan((CAST(likes AS DOUBLE) - (SELECT m_likes FROM base))) THEN NULL WHEN (SELECT m_likes FROM base) = 0 THEN CASE WHEN (CAST(likes AS DOUBLE) - (SELECT m_likes FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(likes AS DOUBLE) - (SELECT m_likes FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(likes AS DOUBLE) - (SELECT m_likes FROM base)) / (SELECT m_likes FROM base)) THEN NULL ELSE (CAST(likes AS DOUBLE) - (SELECT m_likes FROM base)) / (SELECT m_likes FROM base) END AS likes,
       CASE WHEN dislikes IS NULL OR (SELECT m_dislikes FROM base) IS NULL OR isnan((CAST(dislikes AS DOUBLE) - (SELECT m_dislikes FROM base))) THEN NULL WHEN (SELECT m_dislikes FROM base) = 0 THEN CASE WHEN (CAST(dislikes AS DOUBLE) - (SELECT m_dislikes FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(dislikes AS DOUBLE) - (SELECT m_dislikes FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(dislikes AS DOUBLE) - (SELECT m_dislikes FROM base)) / (SELECT m_dislikes FROM base)) THEN NULL ELSE (CAST(dislikes AS DOUBLE) - (SELECT m_dislikes FROM base)) / (SELECT m_dislikes FROM base) END AS dislikes,
       CASE WHEN comments_added IS NULL OR (SELECT m_comments_added FROM base) IS NULL OR isnan((CAST(comments_added AS DOUBLE) - (SELECT m_comments_added FROM base))) THEN NULL WHEN (SELECT m_comments_added FROM base) = 0 THEN CASE WHEN (CAST(comments_added AS DOUBLE) - (SELECT m_comments_added FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(comments_added AS DOUBLE) - (SELECT m_comments_added FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(comments_added AS DOUBLE) - (SELECT m_comments_added FROM base)) / (SELECT m_comments_added FROM base)) THEN NULL ELSE (CAST(comments_added AS DOUBLE) - (SELECT m_comments_added FROM base)) / (SELECT m_comments_added FROM base) END AS comments_added,
       CASE WHEN shares IS NULL OR (SELECT m_shares FROM base) IS NULL OR isnan((CAST(shares AS DOUBLE) - (SELECT m_shares FROM base))) THEN NULL WHEN (SELECT m_shares FROM base) = 0 THEN CASE WHEN (CAST(shares AS DOUBLE) - (SELECT m_shares FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(shares AS DOUBLE) - (SELECT m_shares FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(shares AS DOUBLE) - (SELECT m_shares FROM base)) / (SELECT m_shares FROM base)) THEN NULL ELSE (CAST(shares AS DOUBLE) - (SELECT m_shares FROM base)) / (SELECT m_shares FROM base) END AS shares,
       CASE WHEN subscribers_gained IS NULL OR (SELECT m_subscribers_gained FROM base) IS NULL OR isnan((CAST(subscribers_gained AS DOUBLE) - (SELECT m_subscribers_gained FROM base))) THEN NULL WHEN (SELECT m_subscribers_gained FROM base) = 0 THEN CASE WHEN (CAST(subscribers_gained AS DOUBLE) - (SELECT m_subscribers_gained FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(subscribers_gained AS DOUBLE) - (SELECT m_subscribers_gained FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(subscribers_gained AS DOUBLE) - (SELECT m_subscribers_gained FROM base)) / (SELECT m_subscribers_gained FROM base)) THEN NULL ELSE (CAST(subscribers_gained AS DOUBLE) - (SELECT m_subscribers_gained FROM base)) / (SELECT m_subscribers_gained FROM base) END AS subscribers_gained,
       CASE WHEN subscribers IS NULL OR (SELECT m_subscribers FROM base) IS NULL OR isnan((CAST(subscribers AS DOUBLE) - (SELECT m_subscribers FROM base))) THEN NULL WHEN (SELECT m_subscribers FROM base) = 0 THEN CASE WHEN (CAST(subscribers AS DOUBLE) - (SELECT m_subscribers FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(subscribers AS DOUBLE) - (SELECT m_subscribers FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(subscribers AS DOUBLE) - (SELECT m_subscribers FROM base)) / (SELECT m_subscribers FROM base)) THEN NULL ELSE (CAST(subscribers AS DOUBLE) - (SELECT m_subscribers FROM base)) / (SELECT m_subscribers FROM base) END AS subscribers,
       CASE WHEN rpm_in_usd IS NULL OR (SELECT m_rpm_in_usd FROM base) IS NULL OR isnan((CAST(rpm_in_usd AS DOUBLE) - (SELECT m_rpm_in_usd FROM base))) THEN NULL WHEN (SELECT m_rpm_in_usd FROM base) = 0 THEN CASE WHEN (CAST(rpm_in_usd AS DOUBLE) - (SELECT m_rpm_in_usd FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(rpm_in_usd AS DOUBLE) - (SELECT m_rpm_in_usd FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(rpm_in_usd AS DOUBLE) - (SELECT m_rpm_in_usd FROM base)) / (SELECT m_rpm_in_usd FROM base)) THEN NULL ELSE (CAST(rpm_in_usd AS DOUBLE) - (SELECT m_rpm_in_usd FROM base)) / (SELECT m_rpm_in_usd FROM base) END AS rpm_in_usd,
       CASE WHEN average_percentage_viewed IS NULL OR (SELECT m_average_percentage_viewed FROM base) IS NULL OR isnan((CAST(average_percentage_viewed AS DOUBLE) - (SELECT m_average_percentage_viewed FROM base))) THEN NULL WHEN (SELECT m_average_percentage_viewed FROM base) = 0 THEN CASE WHEN (CAST(average_percentage_viewed AS DOUBLE) - (SELECT m_average_percentage_viewed FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(average_percentage_viewed AS DOUBLE) - (SELECT m_average_percentage_viewed FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(average_percentage_viewed AS DOUBLE) - (SELECT m_average_percentage_viewed FROM base)) / (SELECT m_average_percentage_viewed FROM base)) THEN NULL ELSE (CAST(average_percentage_viewed AS DOUBLE) - (SELECT m_average_percentage_viewed FROM base)) / (SELECT m_average_percentage_viewed FROM base) END AS average_percentage_viewed,
       CASE WHEN impressions IS NULL OR (SELECT m_impressions FROM base) IS NULL OR isnan((CAST(impressions AS DOUBLE) - (SELECT m_impressions FROM base))) THEN NULL WHEN (SELECT m_impressions FROM base) = 0 THEN CASE WHEN (CAST(impressions AS DOUBLE) - (SELECT m_impressions FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(impressions AS DOUBLE) - (SELECT m_impressions FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(impressions AS DOUBLE) - (SELECT m_impressions FROM base)) / (SELECT m_impressions FROM base)) THEN NULL ELSE (CAST(impressions AS DOUBLE) - (SELECT m_impressions FROM base)) / (SELECT m_impressions FROM base) END AS impressions,
       CASE WHEN impressions_click_through_rate IS NULL OR (SELECT m_impressions_click_through_rate FROM base) IS NULL OR isnan((CAST(impressions_click_through_rate AS DOUBLE) - (SELECT m_impressions_click_through_rate FROM base))) THEN NULL WHEN (SELECT m_impressions_click_through_rate FROM base) = 0 THEN CASE WHEN (CAST(impressions_click_through_rate AS DOUBLE) - (SELECT m_impressions_click_through_rate FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(impressions_click_through_rate AS DOUBLE) - (SELECT m_impressions_click_through_rate FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(impressions_click_through_rate AS DOUBLE) - (SELECT m_impressions_click_through_rate FROM base)) / (SELECT m_impressions_click_through_rate FROM base)) THEN NULL ELSE (CAST(impressions_click_through_rate AS DOUBLE) - (SELECT m_impressions_click_through_rate FROM base)) / (SELECT m_impressions_click_through_rate FROM base) END AS impressions_click_through_rate,
       CASE WHEN watch_time_in_hours IS NULL OR (SELECT m_watch_time_in_hours FROM base) IS NULL OR isnan((CAST(watch_time_in_hours AS DOUBLE) - (SELECT m_watch_time_in_hours FROM base))) THEN NULL WHEN (SELECT m_watch_time_in_hours FROM base) = 0 THEN CASE WHEN (CAST(watch_time_in_hours AS DOUBLE) - (SELECT m_watch_time_in_hours FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(watch_time_in_hours AS DOUBLE) - (SELECT m_watch_time_in_hours FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(watch_time_in_hours AS DOUBLE) - (SELECT m_watch_time_in_hours FROM base)) / (SELECT m_watch_time_in_hours FROM base)) THEN NULL ELSE (CAST(watch_time_in_hours AS DOUBLE) - (SELECT m_watch_time_in_hours FROM base)) / (SELECT m_watch_time_in_hours FROM base) END AS watch_time_in_hours,
       CASE WHEN average_duration_in_sec IS NULL OR (SELECT m_average_duration_in_sec FROM base) IS NULL OR isnan((CAST(average_duration_in_sec AS DOUBLE) - (SELECT m_average_duration_in_sec FROM base))) THEN NULL WHEN (SELECT m_average_duration_in_sec FROM base) = 0 THEN CASE WHEN (CAST(average_duration_in_sec AS DOUBLE) - (SELECT m_average_duration_in_sec FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(average_duration_in_sec AS DOUBLE) - (SELECT m_average_duration_in_sec FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(average_duration_in_sec AS DOUBLE) - (SELECT m_average_duration_in_sec FROM base)) / (SELECT m_average_duration_in_sec FROM base)) THEN NULL ELSE (CAST(average_duration_in_sec AS DOUBLE) - (SELECT m_average_duration_in_sec FROM base)) / (SELECT m_average_duration_in_sec FROM base) END AS average_duration_in_sec,
       CASE WHEN engagement_ratio IS NULL OR (SELECT m_engagement_ratio FROM base) IS NULL OR isnan((CAST(engagement_ratio AS DOUBLE) - (SELECT m_engagement_ratio FROM base))) THEN NULL WHEN (SELECT m_engagement_ratio FROM base) = 0 THEN CASE WHEN (CAST(engagement_ratio AS DOUBLE) - (SELECT m_engagement_ratio FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(engagement_ratio AS DOUBLE) - (SELECT m_engagement_ratio FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(engagement_ratio AS DOUBLE) - (SELECT m_engagement_ratio FROM base)) / (SELECT m_engagement_ratio FROM base)) THEN NULL ELSE (CAST(engagement_ratio AS DOUBLE) - (SELECT m_engagement_ratio FROM base)) / (SELECT m_engagement_ratio FROM base) END AS engagement_ratio,
       CASE WHEN views_per_sub_gained IS NULL OR (SELECT m_views_per_sub_gained FROM base) IS NULL OR isnan((CAST(views_per_sub_gained AS DOUBLE) - (SELECT m_views_per_sub_gained FROM base))) THEN NULL WHEN (SELECT m_views_per_sub_gained FROM base) = 0 THEN CASE WHEN (CAST(views_per_sub_gained AS DOUBLE) - (SELECT m_views_per_sub_gained FROM base)) > 0 THEN 'inf'::DOUBLE WHEN (CAST(views_per_sub_gained AS DOUBLE) - (SELECT m_views_per_sub_gained FROM base)) < 0 THEN '-inf'::DOUBLE END WHEN isnan((CAST(views_per_sub_gained AS DOUBLE) - (SELECT m_views_per_sub_gained FROM base)) / (SELECT m_views_per_sub_gained FROM base)) THEN NULL ELSE (CAST(views_per_sub_gained AS DOUBLE) - (SELECT m_views_per_sub_gained FROM base)) / (SELECT m_views_per_sub_gained FROM base) END AS views_per_sub_gained
FROM videos
