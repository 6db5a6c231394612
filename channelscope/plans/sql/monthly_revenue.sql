, watched AS (
  SELECT CAST(m.month || '-01' AS DATE) AS month, CAST(date_trunc('month', v.video_publish_time) AS DATE) AS upload_month,
         v.video, m.views, m.views * coalesce(v.rpm_in_usd, 0) / 1000 AS usd
  FROM (SELECT DISTINCT * FROM audience_months) m JOIN videos v ON m.external_video_id = v.video
  WHERE regexp_full_match(m.month, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT month, upload_month, count(DISTINCT video) AS videos, sum(views) AS views, sum(usd) AS revenue_usd,
       sum(usd) / nullif(sum(sum(usd)) OVER (PARTITION BY month), 0) AS share
FROM watched GROUP BY month, upload_month
