-- Latest delivered row per stripped national ID; null and empty IDs form one group.
WITH distinct_rows AS (
    SELECT * FROM seeker_submissions
    QUALIFY row_number() OVER (PARTITION BY load_batch_id, file_row ORDER BY received_at) = 1
),
keyed AS (
    SELECT nullif(regexp_replace(id_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS person_id,
           respondent_id, load_batch_id, file_row, received_at
    FROM distinct_rows
)
SELECT person_id, respondent_id, load_batch_id, file_row, received_at
FROM keyed
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, load_batch_id DESC, file_row DESC) = 1
