SELECT * FROM finding
