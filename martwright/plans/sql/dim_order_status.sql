SELECT * FROM keyed_status
