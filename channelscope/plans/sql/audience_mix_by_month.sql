, months AS (
  SELECT CAST(month || '-01' AS DATE) AS month, country_code,
         CASE lower(is_subscribed) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_subscribed, views
  FROM (SELECT DISTINCT * FROM audience_months)
  WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
segments AS (SELECT month, country_code, is_subscribed, sum(views) AS views FROM months GROUP BY ALL),
totals AS (SELECT month, sum(views) AS total FROM segments GROUP BY month)
SELECT s.month, s.country_code, s.is_subscribed, s.views, s.views / nullif(t.total, 0) AS share,
       coalesce(p.views, 0) / nullif(b.total, 0) AS previous_share
FROM segments s
JOIN totals t ON t.month = s.month
LEFT JOIN totals b ON b.month + INTERVAL 1 MONTH = s.month
LEFT JOIN segments p ON p.month + INTERVAL 1 MONTH = s.month AND p.country_code IS NOT DISTINCT FROM s.country_code
                    AND p.is_subscribed IS NOT DISTINCT FROM s.is_subscribed
