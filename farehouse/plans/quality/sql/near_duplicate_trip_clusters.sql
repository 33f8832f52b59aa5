-- uses: trip_fact
WITH RECURSIVE points AS MATERIALIZED (
    SELECT service_type, vendorid, pickup_locationid, dropoff_locationid, pickup_datetime,
        dropoff_datetime, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id
    FROM trip_fact
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS partner
    FROM points AS a
    JOIN points AS b USING (service_type, vendorid, pickup_locationid, dropoff_locationid)
    WHERE abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60000000
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.id, links.partner FROM reached JOIN links ON links.id = reached.partner
)
SELECT service_type, vendorid, pickup_locationid, dropoff_locationid,
    min(pickup_datetime) AS first_pickup, arg_min(dropoff_datetime, id) AS first_dropoff,
    max(pickup_datetime) AS last_pickup, count(*) AS row_count
FROM points
JOIN (SELECT id, min(partner) AS earliest FROM reached GROUP BY id) USING (id)
GROUP BY service_type, vendorid, pickup_locationid, dropoff_locationid, earliest
HAVING row_count > 1
