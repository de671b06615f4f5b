-- The levels of campaign engagement, each with the fewest responses that earn it.
FROM (VALUES ('unresponsive', 0), ('responsive', 1), ('engaged', 2), ('highly_engaged', 5))
    AS levels(level, least_responses)
