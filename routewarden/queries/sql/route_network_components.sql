WITH RECURSIVE $legs,
links AS (SELECT origin, target FROM legs UNION SELECT target, origin FROM legs),
labels (airport_id, component_id) USING KEY (airport_id) AS (
    SELECT airport_id, airport_id FROM airports
    UNION ALL
    SELECT target, min(labels.component_id)
    FROM labels
    JOIN links ON origin = labels.airport_id
    JOIN recurring.labels AS held ON held.airport_id = target
    WHERE labels.component_id < held.component_id
    GROUP BY target
),
sized AS (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels)
SELECT *, rank() OVER (ORDER BY component_size DESC, component_id) = 1 AS in_main_network
FROM sized
