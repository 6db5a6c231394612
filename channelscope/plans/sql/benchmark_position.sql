SELECT video, days_published, cum_views, band FROM positioned
