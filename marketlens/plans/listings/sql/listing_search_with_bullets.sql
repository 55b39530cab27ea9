WITH found AS (SELECT * FROM {{valid_listings}} WHERE contains(lower(title), 'décor')),
bullets AS (
    SELECT id, bullet.points,
           TRY_CAST(regexp_extract(bullet.view_order, '^[0-9]{1,9}$') AS INT) AS view_order
    FROM (SELECT id, unnest(bullet_points) AS bullet FROM found)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY view_order, points)::INT AS position
    FROM bullets
)
SELECT id, position, ref_id, market_place, title, view_order, points
FROM found LEFT JOIN numbered USING (id)
