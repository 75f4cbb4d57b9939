SELECT geo_id, sum(amount)::DOUBLE AS value FROM located_sales GROUP BY geo_id
