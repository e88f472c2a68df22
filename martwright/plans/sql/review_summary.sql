SELECT * FROM reviewed
