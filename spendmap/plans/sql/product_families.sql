WITH RECURSIVE volumes AS (
    SELECT item, count(*) AS volume FROM product_steps GROUP BY item
), neighbours AS (
    SELECT a, b, count(*) AS steps
    FROM (
        SELECT unnest([item, next_item]) AS a, unnest([next_item, item]) AS b
        FROM product_steps WHERE next_item IS NOT NULL
    )
    GROUP BY a, b
), links AS (
    SELECT a, b FROM neighbours JOIN volumes x ON x.item = a JOIN volumes y ON y.item = b
    WHERE steps >= 3 AND steps * 20 >= greatest(x.volume, y.volume)
), reachable AS (
    SELECT a AS member, a AS other FROM links
    UNION
    SELECT member, b FROM reachable JOIN links ON a = other
)
SELECT member.category AS category, member.product AS product,
       min(other).category AS family_category, min(other).product AS family_product,
       count(*) AS family_size
FROM reachable
GROUP BY member
