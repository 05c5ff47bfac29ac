-- Needs WITH RECURSIVE.
$located,
near AS (
    SELECT s.airport_id AS origin, d.airport_id AS target
    FROM located s JOIN located d ON d.north BETWEEN s.north - 1 / 6370 AND s.north + 1 / 6370
    WHERE s.airport_id <> d.airport_id AND 2 * 6371 * asin(least(1, sqrt(
        sin((d.north - s.north) / 2) ^ 2
        + cos(s.north) * cos(d.north) * sin((d.east - s.east) / 2) ^ 2
    ))) <= 1
),
reached AS (
    SELECT origin AS airport_id, target AS member FROM near
    UNION
    SELECT airport_id, target FROM reached JOIN near ON origin = member
),
clusters AS (
    SELECT airport_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
)
