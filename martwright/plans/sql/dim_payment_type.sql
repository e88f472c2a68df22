SELECT * FROM keyed_payment_type
