SELECT * FROM ip_ranges ORDER BY low_num, high_num, geoname_id
