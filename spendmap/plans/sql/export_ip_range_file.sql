SELECT row_number() OVER (ORDER BY low_num, high_num, geoname_id) AS pos,
       low_num, high_num, geoname_id
FROM ip_ranges
