SELECT line_no, line, dt, dt[1:4] AS year, dt[6:7] AS month, dt[9:10] AS day FROM feed_fields
