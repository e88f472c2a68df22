SELECT * FROM keyed_team
