SELECT a.*, c.name AS country_name FROM audience a LEFT JOIN countries c ON a.country_code = c.alpha_2
