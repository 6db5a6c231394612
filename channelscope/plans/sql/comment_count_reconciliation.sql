,
per_video AS (SELECT vid_id, count(*) AS exported FROM comments WHERE vid_id IS NOT NULL GROUP BY 1)
SELECT v.video, v.comments_added, coalesce(p.exported, 0) AS exported_comments,
       CASE WHEN v.comments_added IS NULL THEN NULL
            WHEN v.comments_added = 0 THEN CASE WHEN coalesce(p.exported, 0) > 0 THEN 'inf'::DOUBLE END
            ELSE coalesce(p.exported, 0) / v.comments_added END AS coverage
FROM videos v LEFT JOIN per_video p ON v.video = p.vid_id
