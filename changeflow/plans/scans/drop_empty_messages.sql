SELECT * FROM oracle_feed WHERE length(payload) > 0
