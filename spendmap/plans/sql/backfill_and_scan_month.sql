SELECT dt, line FROM feed_fields WHERE dt LIKE '2017-10-%'
