-- The last submission of everybody who looks for work, with the nearest open vacancy in the preferred sector.
WITH seekers AS (
    SELECT s.*, regexp_replace(id_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS id,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}') THEN try_cast(replace(date_of_birth, '/', '-') AS DATE)
             WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_cast(substr(date_of_birth, 7, 4) || '-' || substr(date_of_birth, 4, 2) || '-' || substr(date_of_birth, 1, 2) AS DATE)
        END AS birth
    FROM seeker_submissions s
    JOIN (SELECT DISTINCT load_batch_id, file_row FROM survey_validation WHERE len(validation_errors) = 0) v USING (load_batch_id, file_row)
),
people AS (
    SELECT load_batch_id || '-' || file_row AS submission_key, lower(regexp_replace(seeking_work, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS seeking,
        upper(regexp_replace(preferred_sector, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS preferred_sector,
        radians(try_cast(trim(gps_latitude) AS DOUBLE)) AS lat, radians(try_cast(trim(gps_longitude) AS DOUBLE)) AS lon
    FROM seekers
    QUALIFY row_number() OVER (PARTITION BY id, birth ORDER BY received_at DESC, load_batch_id DESC, file_row DESC) = 1
),
vacancies AS (
    SELECT DISTINCT trim(business_id) AS business_id, upper(trim(sector_code)) AS sector,
        radians(try_cast(trim(gps_latitude) AS DOUBLE)) AS b_lat, radians(try_cast(trim(gps_longitude) AS DOUBLE)) AS b_lon
    FROM employer_submissions
    WHERE lower(trim(vacancy_status)) = 'open' AND regexp_full_match(trim(open_vacancies), '[0-9]+') AND CAST(trim(open_vacancies) AS BIGINT) > 0
        AND contains(gps_latitude, '.') AND contains(gps_longitude, '.')
),
distances AS (
    SELECT submission_key, business_id,
        2 * 6371 * asin(sqrt(pow(sin((b_lat - lat) / 2), 2) + cos(lat) * cos(b_lat) * pow(sin((b_lon - lon) / 2), 2))) AS distance_km
    FROM people JOIN vacancies ON preferred_sector = sector
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND b_lat IS NOT NULL AND b_lon IS NOT NULL
),
nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY submission_key ORDER BY distance_km, business_id) = 1
)
SELECT submission_key, preferred_sector, business_id, distance_km
FROM people LEFT JOIN nearest USING (submission_key)
WHERE seeking IN ('true', 'yes', 'y', '1')
