SELECT * FROM anchor
