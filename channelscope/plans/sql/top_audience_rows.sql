SELECT video_title, CAST("rank" AS INTEGER) AS "rank", country_code, is_subscribed, views
FROM audience_ranked WHERE "rank" <= 10
