-- From `log`: each distinct line's `fields` as text, and as numbers where they are well formed.
split_lines AS (
    SELECT
        file_id,
        line_no,
        list_transform(string_split(csv_line, ','), lambda f: trim(f, ' ')) AS fields,
        list_transform(fields, lambda f: try_cast(
            if(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL) AS BIGINT
        )) AS integers,
        list_transform(fields, lambda f: try_cast(
            if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), f, NULL)
            AS DOUBLE
        )) AS decimals
    FROM (SELECT DISTINCT * FROM log)
)
