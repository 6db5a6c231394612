,
scored AS (
  SELECT vid_id,
         len(regexp_extract_all(coalesce(comments, ''), '\p{Latin}')) AS latin,
         len(regexp_extract_all(coalesce(comments, ''), '\p{Cyrillic}')) AS cyrillic,
         len(regexp_extract_all(coalesce(comments, ''), '\p{Devanagari}')) AS devanagari,
         len(regexp_extract_all(coalesce(comments, ''), '[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]')) AS cjk
  FROM comments WHERE vid_id IS NOT NULL
),
typed AS (
  SELECT vid_id,
         CASE WHEN greatest(latin, cyrillic, devanagari, cjk) = 0 THEN 'none'
              WHEN latin = greatest(latin, cyrillic, devanagari, cjk) THEN 'latin'
              WHEN cyrillic = greatest(latin, cyrillic, devanagari, cjk) THEN 'cyrillic'
              WHEN devanagari = greatest(latin, cyrillic, devanagari, cjk) THEN 'devanagari'
              ELSE 'cjk' END AS script
  FROM scored
)
SELECT vid_id, script, count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY vid_id) AS share
FROM typed GROUP BY vid_id, script
