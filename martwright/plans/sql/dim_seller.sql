SELECT * FROM keyed_seller
