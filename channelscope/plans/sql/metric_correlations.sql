, metric_values AS (
  UNPIVOT (
    SELECT video, CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, CAST(dislikes AS DOUBLE) AS dislikes,
           CAST(comments_added AS DOUBLE) AS comments_added, CAST(shares AS DOUBLE) AS shares,
           CAST(subscribers_gained AS DOUBLE) AS subscribers_gained, CAST(subscribers AS DOUBLE) AS subscribers,
           rpm_in_usd, average_percentage_viewed, CAST(impressions AS DOUBLE) AS impressions,
           impressions_click_through_rate, watch_time_in_hours,
           CAST(average_duration_in_sec AS DOUBLE) AS average_duration_in_sec, engagement_ratio, views_per_sub_gained
    FROM videos
  ) ON COLUMNS(* EXCLUDE (video)) INTO NAME metric VALUE value
),
metric_names AS (
  SELECT column_name AS metric
  FROM (DESCRIBE SELECT * EXCLUDE (video, video_title, video_publish_time, average_view_duration) FROM videos)
),
metric_pairs AS (
  SELECT a.metric AS metric_a, b.metric AS metric_b, a.video, a.value AS value_a, b.value AS value_b
  FROM metric_values a JOIN metric_values b ON a.video = b.video AND a.metric < b.metric
  WHERE NOT isnan(a.value) AND NOT isnan(b.value)
),
pair_ranks AS (
  SELECT metric_a, metric_b,
         rank() OVER (PARTITION BY metric_a, metric_b ORDER BY value_a)
           + (count(*) OVER (PARTITION BY metric_a, metric_b, value_a) - 1) / 2.0 AS rank_a,
         rank() OVER (PARTITION BY metric_a, metric_b ORDER BY value_b)
           + (count(*) OVER (PARTITION BY metric_a, metric_b, value_b) - 1) / 2.0 AS rank_b
  FROM metric_pairs
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(r.rank_a) AS videos,
       CASE WHEN count(DISTINCT r.rank_a) > 1 AND count(DISTINCT r.rank_b) > 1 THEN corr(r.rank_a, r.rank_b) END AS correlation
FROM metric_names a
JOIN metric_names b ON a.metric < b.metric
LEFT JOIN pair_ranks r ON r.metric_a = a.metric AND r.metric_b = b.metric
GROUP BY ALL
