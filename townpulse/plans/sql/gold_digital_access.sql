-- Per-township smartphone and internet access from the latest valid silver row per hashed national ID.
WITH distinct_rows AS (
    SELECT * FROM seeker_submissions
    QUALIFY row_number() OVER (PARTITION BY load_batch_id, file_row ORDER BY received_at) = 1
),
typed AS (
    SELECT
        sha256(lower(regexp_replace(id_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS id_number_hash,
        upper(regexp_replace(township, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS township,
        CASE
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_of_birth AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_cast(replace(date_of_birth, '/', '-') AS DATE)
            WHEN regexp_full_match(date_of_birth, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_cast(substr(date_of_birth, 7, 4) || '-' || substr(date_of_birth, 4, 2) || '-' || substr(date_of_birth, 1, 2) AS DATE)
        END AS birth,
        CASE WHEN lower(consent_given) IN ('true', 'yes', 'y', '1') THEN true
             WHEN lower(consent_given) IN ('false', 'no', 'n', '0') THEN false END AS consent,
        CASE WHEN lower(currently_employed) IN ('true', 'yes', 'y', '1') THEN true
             WHEN lower(currently_employed) IN ('false', 'no', 'n', '0') THEN false END AS employed,
        CASE WHEN regexp_full_match(regexp_replace(nqf_level, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?[0-9]+')
             THEN try_cast(regexp_replace(nqf_level, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS INTEGER) END AS nqf,
        CASE WHEN regexp_full_match(regexp_replace(months_unemployed, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?[0-9]+')
             THEN try_cast(regexp_replace(months_unemployed, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS INTEGER) END AS months,
        coalesce(lower(has_smartphone) IN ('true', 'yes', 'y', '1'), false) AS smartphone,
        coalesce(lower(has_internet_access) IN ('true', 'yes', 'y', '1'), false) AS internet,
        received_at, load_batch_id, file_row
    FROM distinct_rows
),
aged AS (
    SELECT *,
        CAST(year(DATE '2026-06-30') - year(birth)
             - CASE WHEN (6, 30) < (month(birth), day(birth)) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM typed
),
silver AS (
    SELECT *,
        CASE WHEN coalesce(consent = false
                           OR NOT (age BETWEEN 14 AND 80)
                           OR (township IS NOT NULL AND township NOT IN (SELECT township_code FROM township_codes))
                           OR NOT (nqf BETWEEN 1 AND 10), false)
             THEN 'REJECTED' ELSE 'VALID' END AS silver_status
    FROM aged
    QUALIFY row_number() OVER (PARTITION BY id_number_hash ORDER BY received_at DESC, load_batch_id DESC, file_row DESC) = 1
)
SELECT
    township,
    CAST(count(*) AS BIGINT) AS total_job_seekers,
    CAST(count(*) FILTER (WHERE smartphone) AS BIGINT) AS smartphone_users,
    CAST(count(*) FILTER (WHERE internet) AS BIGINT) AS internet_users,
    CAST((20000 * count(*) FILTER (WHERE smartphone) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS smartphone_access_pct,
    CAST((20000 * count(*) FILTER (WHERE internet) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS internet_access_pct
FROM silver
WHERE silver_status = 'VALID'
GROUP BY township
