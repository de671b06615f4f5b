-- The statuses of a buyer, each with the most days since the last order that it allows.
FROM (VALUES ('active', 30), ('cooling', 90), ('at_risk', 180), ('churned', 'Infinity'::DOUBLE))
    AS statuses(recency, most_idle_days)
