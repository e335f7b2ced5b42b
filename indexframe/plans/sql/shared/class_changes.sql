-- Current published changes of the four-digit classes.
SELECT * FROM $current
WHERE sheet_kind = 'divisions' AND pct_change IS NOT NULL
  AND regexp_full_match(code_good_service, '[0-9]{4}') AND code_good_service <> '0999'
