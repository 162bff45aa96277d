-- DuckDB measures edits in bytes, so each character is first swapped for a one-byte stand-in.
WITH strays AS (
    SELECT name_key, CAST(sum(row_count) AS BIGINT) AS row_count
    FROM staged_name_keys
    WHERE employee_matches = 0 AND name_key IS NOT NULL
    GROUP BY ALL
), keys AS (
    SELECT name_key, NULL AS employee_id FROM strays
    UNION ALL
    SELECT lower(trim(name, ' ')), employee_id FROM employees WHERE trim(name, ' ') <> ''
), alphabet AS (
    SELECT string_agg(letter, '') AS letters,
           array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS stand_ins
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name_key, '(?s).')) AS letter FROM keys)
), coded AS (
    SELECT *, translate(name_key, (SELECT letters FROM alphabet), (SELECT stand_ins FROM alphabet))
              AS code
    FROM keys
), nearest AS (
    SELECT stray.name_key, known.employee_id, levenshtein(stray.code, known.code) AS distance
    FROM coded AS stray
    JOIN coded AS known ON stray.employee_id IS NULL AND known.employee_id IS NOT NULL
    WHERE abs(length(stray.code) - length(known.code)) <= 2 AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY stray.name_key)
)
SELECT name_key, row_count, min(employee_id) AS employee_id,
       CAST(min(distance) AS INTEGER) AS distance, count(employee_id) AS candidate_count
FROM strays
LEFT JOIN nearest USING (name_key)
GROUP BY ALL
