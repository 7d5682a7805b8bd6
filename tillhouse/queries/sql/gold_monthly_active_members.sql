SELECT * FROM active_mart
