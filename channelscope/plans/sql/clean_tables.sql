-- The cleaned channel tables and the first-month bands, written as DuckDB
-- CTEs over the raw tables. Each expected-result query is these CTEs
-- followed by its own body.
vt_tagged AS (
  SELECT *,
         CASE WHEN regexp_full_match(video_publish_time, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
              THEN CAST(try_strptime(video_publish_time, '%b %d, %Y') AS DATE) END AS pub_date
  FROM (SELECT DISTINCT * FROM video_totals)
),
vt_reason AS (
  SELECT *,
         CASE WHEN video = 'Total' THEN 'summary'
              WHEN pub_date IS NULL THEN 'bad_publish_time' END AS reason0
  FROM vt_tagged
),
vt_final AS (
  SELECT *,
         coalesce(reason0,
                  CASE WHEN count(*) FILTER (WHERE reason0 IS NULL) OVER (PARTITION BY video) > 1
                       THEN 'conflicting_id' END) AS reason
  FROM vt_reason
),
vt_duration AS (
  SELECT *,
         CASE WHEN regexp_full_match(average_view_duration, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN
              TRY_CAST(split_part(average_view_duration, ':', 1) AS BIGINT) END AS dur_h,
         TRY_CAST(split_part(average_view_duration, ':', 2) AS BIGINT) AS dur_m,
         TRY_CAST(split_part(average_view_duration, ':', 3) AS BIGINT) AS dur_s,
         CAST(comments_added + shares + likes + dislikes AS DOUBLE) AS eng_num
  FROM vt_final
  WHERE reason IS NULL
),
videos AS (
  SELECT video, video_title, pub_date AS video_publish_time, average_view_duration, views, likes, dislikes,
         comments_added, shares, subscribers_gained, subscribers, rpm_in_usd, average_percentage_viewed,
         impressions, impressions_click_through_rate, watch_time_in_hours,
         CASE WHEN dur_h <= 23 AND dur_m <= 59 AND dur_s <= 59 THEN dur_h * 3600 + dur_m * 60 + dur_s END
           AS average_duration_in_sec,
         CASE WHEN eng_num IS NULL OR views IS NULL THEN NULL
              WHEN views = 0 THEN CASE WHEN eng_num > 0 THEN 'inf'::DOUBLE WHEN eng_num < 0 THEN '-inf'::DOUBLE END
              ELSE eng_num / views END AS engagement_ratio,
         CASE WHEN views IS NULL OR subscribers_gained IS NULL THEN NULL
              WHEN subscribers_gained = 0 THEN CASE WHEN views > 0 THEN 'inf'::DOUBLE WHEN views < 0 THEN '-inf'::DOUBLE END
              ELSE CAST(views AS DOUBLE) / subscribers_gained END AS views_per_sub_gained
  FROM vt_duration
),
anchor AS (
  SELECT max(video_publish_time) AS latest_publish_date,
         CAST(max(video_publish_time) - INTERVAL 6 MONTH AS DATE) AS cutoff_6_months,
         CAST(max(video_publish_time) - INTERVAL 12 MONTH AS DATE) AS cutoff_12_months
  FROM videos
),
audience AS (
  SELECT video_title, external_video_id, country_code,
         CASE lower(is_subscribed) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_subscribed,
         views, average_watch_time
  FROM (SELECT DISTINCT * FROM audience_splits)
),
daily_typed AS (
  SELECT *,
         coalesce(
           CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(ds, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(ds, '%b %d, %Y') AS DATE) END,
           CASE WHEN regexp_full_match(ds, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
                THEN CAST(try_strptime(ds, '%d %b %Y') AS DATE) END,
           CASE WHEN regexp_full_match(ds, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
                THEN CAST(try_strptime(ds, '%d %B %Y') AS DATE) END,
           CASE WHEN regexp_full_match(ds, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(ds, '%m/%d/%Y') AS DATE) END
         ) AS parsed_date
  FROM (SELECT *, regexp_replace("date", '\bSept\b', 'Sep', 'g') AS ds FROM daily_performance)
),
daily_parsed AS (
  SELECT parsed_date AS "date", external_video_id, video_title, views, video_likes_added, video_dislikes_added,
         user_subscriptions_added, user_subscriptions_removed, average_view_percentage, average_watch_time,
         user_comments_added, export_id, extracted_at
  FROM daily_typed
  WHERE parsed_date IS NOT NULL
),
daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY external_video_id, "date"
             ORDER BY extracted_at DESC NULLS LAST, export_id DESC NULLS LAST, views DESC NULLS LAST,
                      user_subscriptions_added DESC NULLS LAST, user_subscriptions_removed DESC NULLS LAST,
                      video_title DESC NULLS LAST, video_likes_added DESC NULLS LAST, video_dislikes_added DESC NULLS LAST,
                      average_view_percentage DESC NULLS LAST, average_watch_time DESC NULLS LAST,
                      user_comments_added DESC NULLS LAST) AS rn
    FROM daily_parsed)
  WHERE rn = 1
),
comments AS (
  SELECT DISTINCT * FROM video_comments
),
aged AS (
  SELECT d.external_video_id, d."date", d.views, d.video_title AS daily_title, v.video_title,
         v.video_publish_time,
         CAST(d."date" - v.video_publish_time AS INTEGER) AS days_published,
         v.video_publish_time >= (SELECT cutoff_12_months FROM anchor) AS in_cohort,
         CAST(d."date" - v.video_publish_time AS INTEGER) BETWEEN 0 AND 30 AS in_first_month
  FROM daily d JOIN videos v ON d.external_video_id = v.video
),
bands_daily AS (
  SELECT days_published, avg(views) AS mean_views,
         quantile_cont(views, 0.2) AS p20_views, quantile_cont(views, 0.5) AS median_views,
         quantile_cont(views, 0.8) AS p80_views
  FROM aged
  WHERE in_cohort AND in_first_month
  GROUP BY days_published
),
bands AS (
  SELECT days_published, mean_views, p20_views, median_views, p80_views,
         sum(p20_views) OVER w AS cum_p20_views,
         sum(median_views) OVER w AS cum_median_views,
         sum(p80_views) OVER w AS cum_p80_views
  FROM bands_daily
  WINDOW w AS (ORDER BY days_published ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
comparison AS (
  SELECT a.external_video_id AS video, a.video_title, a.days_published, a.views,
         sum(a.views) OVER (PARTITION BY a.external_video_id ORDER BY a.days_published
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_views,
         b.cum_p20_views, b.cum_median_views, b.cum_p80_views
  FROM aged a LEFT JOIN bands b USING (days_published)
  WHERE a.in_first_month
),
positioned AS (
  SELECT *,
         CASE WHEN cum_views IS NULL OR cum_p20_views IS NULL OR cum_median_views IS NULL OR cum_p80_views IS NULL
                   THEN NULL
              WHEN cum_views < cum_p20_views THEN 'below_p20'
              WHEN cum_views < cum_median_views THEN 'p20_to_median'
              WHEN cum_views <= cum_p80_views THEN 'median_to_p80'
              ELSE 'above_p80' END AS band
  FROM comparison
),
audience_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY video_title
           ORDER BY is_subscribed DESC NULLS LAST, views DESC NULLS LAST, country_code ASC NULLS LAST) AS "rank"
  FROM audience
),
countries AS (
  SELECT alpha_2, min(name) AS name FROM country_codes WHERE regexp_full_match(alpha_2, '[A-Z]{2}') GROUP BY alpha_2
)
