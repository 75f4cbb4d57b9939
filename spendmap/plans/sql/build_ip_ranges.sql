SELECT * FROM ip_ranges
