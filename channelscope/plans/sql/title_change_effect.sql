, titled AS (
  SELECT *, lag(daily_title) OVER (PARTITION BY external_video_id ORDER BY "date") AS old_title FROM aged
),
usual AS (SELECT days_published, avg(views) AS usual FROM aged WHERE views IS NOT NULL GROUP BY days_published),
compared AS (
  SELECT t.external_video_id AS video, t."date" AS change_date, t.old_title, t.daily_title AS new_title,
         coalesce(sum(a.views) FILTER (WHERE a."date" < t."date"), 0) AS views_before,
         coalesce(sum(a.views) FILTER (WHERE a."date" >= t."date"), 0) AS views_after,
         coalesce(sum(u.usual) FILTER (WHERE a."date" < t."date"), 0) AS expected_before,
         coalesce(sum(u.usual) FILTER (WHERE a."date" >= t."date"), 0) AS expected_after
  FROM titled t
  LEFT JOIN aged a ON a.external_video_id = t.external_video_id AND a.views IS NOT NULL AND a."date" BETWEEN t."date" - 28 AND t."date" + 27
  LEFT JOIN usual u ON u.days_published = a.days_published
  WHERE t.old_title <> t.daily_title
  GROUP BY ALL
)
SELECT *, (views_after / nullif(expected_after, 0)) / nullif(views_before / nullif(expected_before, 0), 0) AS effect FROM compared
