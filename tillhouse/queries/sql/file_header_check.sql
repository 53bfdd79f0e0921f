WITH compared AS (
    SELECT folder, file_name,
        [name FOR name IN expected IF NOT list_contains(coalesce(names, []), name)] AS missing,
        list_distinct([
            name FOR name IN coalesce(names, [])
            IF NOT list_contains(expected, name) OR len([1 FOR other IN names IF other = name]) > 1
        ]) AS extra
    FROM judged_files
    WHERE expected IS NOT NULL
)
SELECT folder, file_name, missing = [] AND extra = [] AS header_ok,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns
FROM compared
