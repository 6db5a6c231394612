SELECT video, days_published, views, cum_views FROM comparison
