SELECT * FROM keyed_customer
