-- uses: handovers, core_customers, core_sellers
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix,
           list_transform([trim(geolocation_lat, ' '), trim(geolocation_lng, ' ')], lambda text:
               if(regexp_full_match(text, '[+-]?\d*\.?\d*'), try_cast(text AS double), NULL))
               AS point
    FROM raw_geolocation
), places AS (
    SELECT zip_prefix, radians(median(point[1])) AS lat, radians(median(point[2])) AS lng
    FROM points WHERE abs(point[1]) <= 90 AND abs(point[2]) <= 180 GROUP BY zip_prefix
), directions AS (
    SELECT zip_prefix, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS direction FROM places
), shipped AS (
    SELECT h.*, 2 * 6371 * asin(list_distance(origin.direction, destination.direction) / 2) AS km
    FROM handovers h
    LEFT JOIN (SELECT DISTINCT seller_id, zip_prefix FROM core_sellers) s USING (seller_id)
    LEFT JOIN core_customers c USING (customer_id)
    LEFT JOIN directions origin ON origin.zip_prefix = s.zip_prefix
    LEFT JOIN directions destination ON destination.zip_prefix = c.zip_prefix
    WHERE purchase_date BETWEEN '2017-01-01' AND '2018-08-31'
)
SELECT (floor(km / 250) * 250)::int AS band_km, count(*) AS order_items, avg(km) AS avg_distance_km,
       avg(lead_time_days) AS avg_lead_time_days, avg(handover_on_time) AS supplier_otd,
       avg(delivery_on_time) AS delivery_otd, avg(freight_brl) AS avg_freight_brl
FROM shipped GROUP BY band_km
