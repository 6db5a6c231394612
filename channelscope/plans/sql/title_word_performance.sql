, title_words AS (
  SELECT DISTINCT video, lower(word) AS word, impressions_click_through_rate AS ctr, views
  FROM (SELECT *, unnest(regexp_extract_all(video_title, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS word FROM videos)
),
word_medians AS (
  SELECT word, count(*) AS videos, median(ctr) AS median_ctr, median(CAST(views AS DOUBLE)) AS median_views
  FROM title_words GROUP BY word
),
channel AS (
  SELECT median(impressions_click_through_rate) AS ctr, median(CAST(views AS DOUBLE)) AS views
  FROM videos WHERE video_publish_time >= (SELECT cutoff_12_months FROM anchor)
)
SELECT word, videos, median_ctr, median_views, (median_ctr - ctr) / ctr AS ctr_deviation,
       (median_views - views) / views AS views_deviation
FROM word_medians, channel
