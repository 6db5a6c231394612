,
top_codes AS (
  SELECT DISTINCT video_title, country_code FROM audience_ranked WHERE "rank" <= 10 AND country_code IS NOT NULL
)
SELECT a.video_title, a.is_subscribed,
       CASE WHEN t.country_code IS NOT NULL AND c.name IS NOT NULL THEN c.name ELSE 'Other' END AS country,
       sum(a.views) AS views
FROM audience a
LEFT JOIN top_codes t ON a.video_title = t.video_title AND a.country_code = t.country_code
LEFT JOIN countries c ON a.country_code = c.alpha_2
GROUP BY ALL
