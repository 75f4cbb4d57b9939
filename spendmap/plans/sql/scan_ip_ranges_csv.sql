SELECT low_num, high_num, geoname_id FROM ip_ranges
