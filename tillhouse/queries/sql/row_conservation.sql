SELECT feed, batch_date, count(*) AS raw_rows,
    count(*) FILTER (defect IS NULL AND place = 1) AS staged_rows,
    count(defect) AS invalid_rows,
    count(*) FILTER (defect IS NULL AND place > 1 AND NOT is_resent) AS duplicate_rows,
    count(*) FILTER (defect IS NULL AND is_resent) AS already_loaded_rows,
    ((20000 * (invalid_rows + duplicate_rows) + raw_rows) // (2 * raw_rows) * 0.01)::DECIMAL(5, 2)
        AS reject_pct
FROM row_fates
GROUP BY feed, batch_date
