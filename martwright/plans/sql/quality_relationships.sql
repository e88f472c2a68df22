SELECT * FROM id_finding WHERE area = 'relationships'
