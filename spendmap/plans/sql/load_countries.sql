SELECT * FROM loaded_countries
