WITH people AS (
    SELECT customer_id, dob, city, string_split(translate(
        customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS letters
    FROM customer_versions
    WHERE is_current AND city <> '' AND customer_name <> ''
),
pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, dob, city, a.letters AS one,
        b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (dob, city)
    WHERE a.customer_id < b.customer_id
)
-- DuckDB counts edits in bytes, so each code point of a pair is first given a one-byte stand-in.
SELECT customer_a, customer_b, dob, city, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
)::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2
