WITH RECURSIVE $legs,
hub AS (
    SELECT airport_id
    FROM airports LEFT JOIN legs ON origin = airport_id
    GROUP BY airport_id
    ORDER BY sum(routes) DESC NULLS LAST, airport_id
    LIMIT 1
),
edges AS (
    SELECT true AS outward, origin, target FROM legs
    UNION ALL SELECT false, target, origin FROM legs
),
reached (outward, node, steps) USING KEY (outward, node) AS (
    SELECT unnest([true, false]), airport_id, 0 FROM hub
    UNION ALL
    SELECT DISTINCT edges.outward, target, reached.steps + 1
    FROM reached
    JOIN edges ON edges.outward = reached.outward AND origin = reached.node
    ANTI JOIN recurring.reached AS seen ON seen.outward = edges.outward AND seen.node = target
)
SELECT airport_id, (FROM hub) AS hub_id,
    min(steps) FILTER (outward) AS legs_from_hub,
    min(steps) FILTER (NOT outward) AS legs_to_hub
FROM airports LEFT JOIN reached ON node = airport_id
GROUP BY airport_id
