WITH records AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS record
    FROM (SELECT DISTINCT * FROM download_metadata)
), fields AS (
    SELECT *, record ->> 'size' AS size, record ->> 'last_modified' AS modified,
           string_split(regexp_extract(record ->> 'description', month || ' - ' || month), ' - ') AS span
    FROM records, (
        SELECT '(' || string_agg(monthname(make_date(2000, n, 1)), '|') || ') \d{4}' AS month
        FROM range(1, 13) months(n))
)
SELECT workbook_id, received_at, record IS NOT NULL AS is_valid,
       record ->> 'id' AS resource_id, record ->> 'dataset_id' AS dataset_id,
       CASE record ->> 'microdata' WHEN 'true' THEN true WHEN 'false' THEN false END AS microdata,
       CASE WHEN regexp_full_match(modified, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(modified AS TIMESTAMP) END AS last_modified,
       CASE WHEN regexp_full_match(size, '\d+(\.\d+)?[KM]?')
            THEN rtrim(size, 'KM')::DOUBLE * pow(1024, strpos('KM', right(size, 1))) END AS size_bytes,
       try_strptime(span[1], '%B %Y')::DATE AS claimed_first_month,
       try_strptime(span[2], '%B %Y')::DATE AS claimed_last_month,
       TRY_CAST(regexp_extract(record ->> 'description', '(\d{4}) *= *100', 1) AS INT) AS base_year
FROM fields
