-- Whether each delivered row's stripped national ID is 13 digits with a valid Luhn check digit.
WITH ids AS (
    SELECT load_batch_id, file_row, id_number, regexp_replace(id_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS id_s
    FROM seeker_submissions
)
SELECT load_batch_id, file_row, id_number,
    CASE WHEN regexp_full_match(coalesce(id_s, ''), '[0-9]{13}') THEN (
        SELECT sum(CASE WHEN (13 - i) % 2 = 1
                        THEN (coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) * 2) // 10 + (coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) * 2) % 10
                        ELSE coalesce(try_cast(substr(id_s, i, 1) AS INTEGER), 0) END) % 10 = 0
        FROM range(1, 14) AS r(i)
    ) ELSE false END AS id_valid
FROM ids
