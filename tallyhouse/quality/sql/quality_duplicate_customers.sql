-- DuckDB's levenshtein counts bytes, so one edit is spelt out: dropping one character from either name or both.
WITH people AS (
    SELECT customer_id, birthdate,
           translate(first_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS first_name,
           translate(last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS last_name
    FROM ${gold_dim_customers}
    WHERE first_name != '' AND last_name != ''
), candidates AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.birthdate,
           if(a.first_name = b.first_name, a.last_name, a.first_name) AS x,
           if(a.first_name = b.first_name, b.last_name, b.first_name) AS y
    FROM people a JOIN people b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
    WHERE a.first_name = b.first_name OR a.last_name = b.last_name
)
SELECT customer_id_a, customer_id_b, birthdate, (x != y)::INT AS distance
FROM candidates
WHERE true IN [list_has_any([x, x[:i - 1] || x[i + 1:]], [y, y[:i - 1] || y[i + 1:]]) FOR i IN range(1, length(x) + 2)]
