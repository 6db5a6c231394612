, top_codes AS (
  SELECT DISTINCT video_title, country_code FROM audience_ranked WHERE "rank" <= 10 AND country_code IS NOT NULL
),
pieces AS (
  SELECT a.video_title, a.is_subscribed,
         CASE WHEN t.country_code IS NOT NULL AND c.name IS NOT NULL THEN c.name ELSE 'Other' END AS country,
         a.country_code, a.views
  FROM audience a
  LEFT JOIN top_codes t ON a.video_title = t.video_title AND a.country_code = t.country_code
  LEFT JOIN countries c ON a.country_code = c.alpha_2
)
SELECT video_title,
       row_number() OVER (PARTITION BY video_title
                          ORDER BY is_subscribed ASC NULLS LAST, views ASC NULLS LAST, country, country_code ASC NULLS LAST) AS position,
       is_subscribed, country, country_code, views
FROM pieces
