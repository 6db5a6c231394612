, comment_words AS (
  SELECT vid_id, lower(word) AS word, count(DISTINCT comment_id) AS comments
  FROM (SELECT comment_id, vid_id, unnest(regexp_extract_all(comments, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS word
        FROM comments WHERE vid_id IS NOT NULL)
  GROUP BY ALL
),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS videos,
         comments * ln((SELECT count(DISTINCT vid_id) FROM comment_words) / count(*) OVER (PARTITION BY word)) AS score
  FROM comment_words
),
keywords AS (
  SELECT vid_id, row_number() OVER (PARTITION BY vid_id ORDER BY score DESC, word) AS rank, word, comments, videos, score
  FROM scored WHERE score > 0
)
SELECT * FROM keywords WHERE rank <= 10
