, codes AS (
  SELECT comment_id, vid_id, like_count, string_split(code, ':') AS parts
  FROM (SELECT comment_id, vid_id, like_count, unnest(regexp_extract_all(comments, '[0-9:]+')) AS code
        FROM comments WHERE vid_id IS NOT NULL)
  WHERE regexp_full_match(code, '[0-9]{1,2}:[0-5][0-9]') OR regexp_full_match(code, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
),
cited AS (
  SELECT DISTINCT comment_id, vid_id, like_count,
         CASE len(parts) WHEN 3 THEN 60 * CAST(parts[1] AS INTEGER) + CAST(parts[2] AS INTEGER)
              ELSE CAST(parts[1] AS INTEGER) END AS minute
  FROM codes
)
SELECT vid_id, minute, count(*) AS comments, sum(like_count) AS total_likes FROM cited GROUP BY ALL
