SELECT coalesce(c.name, 'Other') AS country, a.is_subscribed, sum(a.views) AS views,
       CASE WHEN (SELECT sum(views) FROM audience) = 0 THEN NULL
            ELSE sum(a.views) / (SELECT sum(views) FROM audience) END AS share
FROM audience a LEFT JOIN countries c ON a.country_code = c.alpha_2
GROUP BY ALL
