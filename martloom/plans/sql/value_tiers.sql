-- The value tiers, each with the least revenue that earns it.
FROM (VALUES ('prospect', '-Infinity'::DOUBLE), ('bronze', 0.01), ('silver', 250), ('gold', 1000), ('platinum', 5000))
    AS tiers(tier, least_revenue)
