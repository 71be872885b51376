"""Reference DuckDB SQL that gives the tests the expected result of each network query."""

from __future__ import annotations

from skyledger.schema.expected import lower

ROUTE_SHORTEST_DISTANCES = """
WITH RECURSIVE links AS (
    SELECT departure_city AS src, arrival_city AS dst, min(distance)::BIGINT AS km
    FROM flight_route WHERE distance > 0 AND departure_city <> arrival_city GROUP BY ALL
), paths(src, dst, cost) USING KEY (src, dst) AS (
    SELECT src, dst, [km, 1] FROM links
    UNION ALL
    SELECT p.src, l.dst, min([p.cost[1] + l.km, p.cost[2] + 1])
    FROM paths p JOIN links l ON l.src = p.dst AND l.dst <> p.src
    LEFT JOIN recurring.paths known ON known.src = p.src AND known.dst = l.dst
    WHERE known.cost IS NULL OR [p.cost[1] + l.km, p.cost[2] + 1] < known.cost
    GROUP BY p.src, l.dst
)
SELECT src AS departure_city, dst AS arrival_city, cost[1] AS total_distance,
       cost[2]::INT AS leg_count
FROM paths
"""

ROUTE_ROUND_TRIP_GROUPS = """
WITH RECURSIVE reach(src, dst) AS (
    SELECT DISTINCT city, city
    FROM (SELECT unnest([departure_city, arrival_city]) AS city FROM flight_route)
    UNION
    SELECT src, arrival_city FROM reach JOIN flight_route ON departure_city = dst
)
SELECT there.src AS city, min(there.dst) AS group_city, count(*) AS group_size
FROM reach there JOIN reach back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
"""

EARLIEST_ARRIVALS = """
WITH RECURSIVE origin AS (
    SELECT departure_city FROM flight GROUP BY ALL ORDER BY count(*) DESC, departure_city LIMIT 1
), usable AS (
    FROM flight WHERE available_seats > 0 AND arrival_time > departure_time
), landings(city, landed_at) AS (
    SELECT arrival_city, arrival_time FROM usable JOIN origin USING (departure_city)
    WHERE departure_time >= '2024-02-01'
    UNION
    SELECT arrival_city, arrival_time FROM landings JOIN usable
      ON departure_city = city AND departure_time >= landed_at + INTERVAL 45 MINUTE
)
SELECT (FROM origin) AS origin_city, city, min(landed_at) AS earliest_arrival
FROM landings WHERE city <> (FROM origin) GROUP BY city
"""

ONWARD_CONNECTIONS = """
SELECT a.flight_id, count(b.flight_id) AS connection_count,
       first(b.flight_id ORDER BY b.price, b.flight_id) AS cheapest_flight_id,
       min(b.price) AS cheapest_price
FROM flight a LEFT JOIN (FROM flight WHERE available_seats > 0) b
  ON b.departure_city = a.arrival_city AND b.arrival_city <> a.departure_city
 AND b.departure_time >= a.arrival_time + INTERVAL 45 MINUTE
 AND b.departure_time <= a.arrival_time + INTERVAL 6 HOUR
GROUP BY a.flight_id
"""

_BARE_EMAIL = lower("trim(email, ' ')")

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, date_of_birth, {_BARE_EMAIL} AS bare_email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_account
), links(src, dst) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (bare_email)
    WHERE bare_email <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (date_of_birth, digits) WHERE length(digits) >= 7
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, dst FROM reach JOIN links ON src = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
