WITH RECURSIVE direct AS MATERIALIZED (
    SELECT pulocationid AS origin, dolocationid AS destination,
           list_sort(list(floor(duration)::BIGINT))[(count(*) + 1) // 2] AS median
    FROM silver WHERE duration >= 1 AND pulocationid <> dolocationid
    GROUP BY ALL HAVING count(*) >= 3
), best (from_zone, to_zone, seconds, links) USING KEY (from_zone, to_zone) AS (
    SELECT origin, destination, median, 1 FROM direct
    UNION ALL
    SELECT chain.from_zone, destination, min(chain.seconds + median), min(chain.links) + 1
    FROM best AS chain
    JOIN direct ON origin = chain.to_zone AND destination <> chain.from_zone
    LEFT JOIN recurring.best AS known
      ON known.from_zone = chain.from_zone AND known.to_zone = destination
    WHERE known.seconds IS NULL OR chain.seconds + median < known.seconds
    GROUP BY chain.from_zone, destination
)
SELECT * FROM best
