SELECT dt, sum(c.sent)::BIGINT AS sent, sum(c.landed)::BIGINT AS landed,
       sum(greatest(c.sent - c.landed, 0))::BIGINT AS missing,
       sum(greatest(c.landed - c.sent, 0))::BIGINT AS surplus
FROM line_copies c
GROUP BY dt
