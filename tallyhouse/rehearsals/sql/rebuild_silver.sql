WITH old_rows AS (SELECT table_name, content FROM ${merged_rows}), new_rows AS ${first_loaded_rows}
FROM ${silver_differences}
