-- Rows and share of accepted distinct rows by employment status, transport mode and source channel.
WITH validated AS (
WITH parsed AS (
    SELECT
        load_batch_id, file_row, respondent_id,
        coalesce(lower(regexp_replace(consent_given, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('true', 'yes', 'y', '1'), false) AS consent_ok,
        CASE
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_cast(replace(date_of_birth, '/', '-') AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_cast(substr(date_of_birth, 7, 4) || '-' || substr(date_of_birth, 4, 2) || '-' || substr(date_of_birth, 1, 2) AS DATE)
        END AS birth,
        upper(regexp_replace(township, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS code,
        regexp_replace(id_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS id_s,
        nqf_level,
        regexp_replace(nqf_level, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS nqf_s,
        gps_latitude, gps_longitude,
        regexp_replace(gps_latitude, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS lat_s,
        regexp_replace(gps_longitude, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS lon_s
    FROM seeker_submissions
),
luhn AS (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(id_s, ''), '[0-9]{13}') THEN (
            SELECT sum(CASE WHEN (13 - i) % 2 = 1
                            THEN (coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) * 2) // 10 + (coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) * 2) % 10
                            ELSE coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) END) % 10 = 0
            FROM range(1, 14) AS r(i)
        ) ELSE false END AS id_ok
    FROM parsed
),
checked AS (
    SELECT *,
        CAST(year(DATE '2026-06-30') - year(birth) - CASE WHEN (6, 30) < (month(birth), day(birth)) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM luhn
)
SELECT
    load_batch_id, file_row, respondent_id,
    list_filter([
        CASE WHEN NOT consent_ok THEN 'CONSENT_REQUIRED' END,
        CASE WHEN coalesce(NOT (age BETWEEN 14 AND 80), true) THEN 'AGE_RANGE_VALID' END,
        CASE WHEN code IS NULL OR code NOT IN (SELECT township_code FROM township_codes) THEN 'TOWNSHIP_VALID' END,
        CASE WHEN NOT id_ok THEN 'SA_ID_LUHN_VALID' END,
        CASE WHEN nqf_level IS NOT NULL
                  AND NOT coalesce(regexp_full_match(nqf_s, '[+-]?[0-9]+') AND try_cast(nqf_s AS BIGINT) BETWEEN 1 AND 10, false)
             THEN 'NQF_LEVEL_VALID' END,
        CASE WHEN gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL AND (
                 NOT regexp_full_match(lat_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 OR NOT regexp_full_match(lon_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 OR NOT coalesce(try_cast(lat_s AS DOUBLE) BETWEEN -27.5 AND -25.0, false)
                 OR NOT coalesce(try_cast(lon_s AS DOUBLE) BETWEEN 27.0 AND 29.5, false))
             THEN 'GPS_IN_GAUTENG' END
    ], lambda x: x IS NOT NULL) AS validation_errors
FROM checked
),
rows_once AS (
    SELECT * FROM seeker_submissions
    QUALIFY row_number() OVER (PARTITION BY load_batch_id, file_row ORDER BY received_at) = 1
),
accepted AS (
    SELECT r.*
    FROM rows_once r
    JOIN (SELECT DISTINCT load_batch_id, file_row FROM validated WHERE len(validation_errors) = 0) a USING (load_batch_id, file_row)
),
pairs AS (
    SELECT 'employment_status' AS dimension, regexp_replace(employment_status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS value FROM accepted
    UNION ALL SELECT 'transport_mode', regexp_replace(transport_mode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FROM accepted
    UNION ALL SELECT 'source_channel', regexp_replace(source_channel, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FROM accepted
),
counted AS (
    SELECT dimension, value, CAST(count(*) AS BIGINT) AS rows FROM pairs GROUP BY dimension, value
)
SELECT dimension, value, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY dimension) AS share
FROM counted
