SELECT dt, line FROM feed_fields
