SELECT * FROM address_runs WHERE geo_id IS NOT NULL
