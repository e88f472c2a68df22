SELECT * FROM paid
