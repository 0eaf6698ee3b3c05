-- Every record of every feed file, with its unquoted fields, its fault and the column that has it.
WITH files AS (
    SELECT file_path, field_types, field_names,
           regexp_split_to_array(regexp_replace(file_content, '\r?\n\z', ''), '\r?\n') AS lines
    FROM ${assigned_files}
    WHERE table_name IS NOT NULL
), records AS (
    SELECT file_path, field_types, field_names, generate_subscripts(lines, 1) AS line_number,
           ',' || unnest(lines) AS line
    FROM files
), parsed AS (
    SELECT *, [CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE nullif(field[2:], '') END
               FOR field IN regexp_extract_all(line, ',("([^"]|"")*"|[^",]*)')] AS fields
    FROM records
    WHERE line_number > 1
), checked AS (
    SELECT *,
           regexp_full_match(line, '(,("([^"]|"")*"|[^",]*))+') AND len(fields) = len(field_types) AS well_formed,
           list_position([
               CASE field_types[i]
                   WHEN 'I' THEN regexp_full_match(field, ' *[+-]?\d+ *') AND try_cast(field AS INT) IS NOT NULL
                   WHEN 'B' THEN regexp_full_match(field, ' *[+-]?\d+ *') AND try_cast(field AS BIGINT) IS NOT NULL
                   WHEN 'D' THEN regexp_full_match(field, ' *\d{4}-\d\d-\d\d *')
                       AND (year(try_cast(field AS DATE)) > 0) IS TRUE
                   WHEN 'S' THEN regexp_full_match(field, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                       AND (year(try_cast(trim(field) AS TIMESTAMP)) > 0) IS TRUE
               END OR field IS NULL
               FOR field, i IN fields], false) AS mistyped,
           list_position([field_types[i] = 'T' AND length(field) > 50 FOR field, i IN fields], true) AS overlong
    FROM parsed
)
SELECT file_path, line_number, line[2:] AS record, fields,
       CASE WHEN NOT well_formed THEN 'shape' WHEN mistyped > 0 THEN 'type'
           WHEN overlong > 0 THEN 'length' END AS fault,
       if(well_formed, field_names[coalesce(mistyped, overlong)], NULL) AS faulty_column
FROM checked
