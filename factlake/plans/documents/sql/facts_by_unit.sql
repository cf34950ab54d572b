-- The rows of `tagged`, with their JSON map `units` unfolded to one row per fact.
WITH lists AS (
    SELECT * EXCLUDE (units), unnest(json_keys(units)) AS unit, unnest(units -> '$.*') AS facts
    FROM tagged
),
elements AS (SELECT * EXCLUDE (facts), unnest(facts -> '$[*]') AS fact FROM lists)
SELECT * EXCLUDE (fact),
    (fact ->> 'val')::DOUBLE AS value,
    (fact ->> 'fy')::INT AS fy,
    fact ->> 'fp' AS fp,
    fact ->> 'form' AS form,
    fact ->> 'frame' AS frame,
    fact ->> 'accn' AS accn,
    (fact ->> 'start')::DATE AS start_date,
    (fact ->> 'end')::DATE AS end_date,
    (fact ->> 'filed')::DATE AS filed
FROM elements
