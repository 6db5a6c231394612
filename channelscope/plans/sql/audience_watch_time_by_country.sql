SELECT coalesce(c.name, 'Other') AS country, a.is_subscribed, sum(a.views) AS views,
       sum(a.views * a.average_watch_time) FILTER (WHERE a.average_watch_time IS NOT NULL) AS watch_minutes,
       CASE WHEN sum(a.views) FILTER (WHERE a.average_watch_time IS NOT NULL) = 0 THEN
                 CASE WHEN sum(a.views * a.average_watch_time) > 0 THEN 'inf'::DOUBLE
                      WHEN sum(a.views * a.average_watch_time) < 0 THEN '-inf'::DOUBLE END
            ELSE sum(a.views * a.average_watch_time) FILTER (WHERE a.average_watch_time IS NOT NULL)
                 / sum(a.views) FILTER (WHERE a.average_watch_time IS NOT NULL) END AS average_watch_time
FROM audience a LEFT JOIN countries c ON a.country_code = c.alpha_2
GROUP BY ALL
