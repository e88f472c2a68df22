SELECT * FROM keyed_category
