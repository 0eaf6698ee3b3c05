-- Every row of `delta` with its cleaned values next to the raw ones.
SELECT *,
       regexp_replace(cid, '^NAS', '') AS clean_cid,
       if(bdate <= DATE '2025-04-01', bdate, NULL) AS clean_bdate,
       coalesce(MAP {'f': 'Female', 'female': 'Female', 'm': 'Male', 'male': 'Male'}[lower(trim(gen, ' '))], 'n/a')
           AS clean_gen
FROM delta
