-- uses: for_hire_trips
WITH RECURSIVE links AS MATERIALIZED (
    SELECT base, affiliate AS partner FROM for_hire_trips
    UNION
    SELECT affiliate, base FROM for_hire_trips
),
reached AS (
    SELECT base, base AS partner FROM links WHERE base IS NOT NULL
    UNION
    SELECT reached.base, links.partner FROM reached JOIN links ON links.base = reached.partner
)
SELECT base, network, count(*) OVER members AS network_bases, coalesce(sent, 0) AS trips,
    CAST(sum(coalesce(sent, 0)) OVER members AS BIGINT) AS network_trips
FROM (SELECT base, min(partner) AS network FROM reached GROUP BY base)
LEFT JOIN (SELECT base, count(*) AS sent FROM for_hire_trips GROUP BY base) USING (base)
WINDOW members AS (PARTITION BY network)
