WITH RECURSIVE links AS (
    SELECT DISTINCT origin_airport_id AS origin, dest_airport_id AS dest
    FROM flown WHERE origin_airport_id <> dest_airport_id
),
paths(origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.origin, l.dest, p.legs + 1
    FROM paths p
    JOIN links l ON l.origin = p.dest AND l.dest <> p.origin
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.dest = l.dest
)
SELECT origin AS origin_airport_id, dest AS dest_airport_id, legs FROM paths
