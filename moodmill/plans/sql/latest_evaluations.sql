WITH ${evaluation_entries}
SELECT
    classifier, features, batch_size, batch_no, file_id, line_no, accuracy, cm00, cm04, cm40, cm44
FROM entries
WHERE is_consistent
QUALIFY row_number() OVER (
    PARTITION BY classifier, features, batch_size, batch_no ORDER BY file_id DESC, line_no DESC
) = 1
