SELECT * FROM audience
