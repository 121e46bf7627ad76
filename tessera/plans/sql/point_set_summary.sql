WITH per_id AS (SELECT DISTINCT ON (point_id) * FROM point_sets),
raw AS (SELECT dataset, count(*) AS rows, bool_or(radius IS NOT NULL) AS has_radius FROM point_sets GROUP BY dataset),
ids AS (
    SELECT dataset, count(*) AS ids,
        count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS missing,
        count(DISTINCT (x, y)) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS locations,
        count(DISTINCT label) AS labels,
        min(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS x_min,
        max(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS x_max,
        min(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS y_min,
        max(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS y_max
    FROM per_id GROUP BY dataset
)
SELECT raw.dataset, rows, ids, rows - ids AS repeated, missing, locations, labels,
       x_min, x_max, y_min, y_max, has_radius
FROM raw JOIN ids USING (dataset)
