WITH stripped AS (
    SELECT *, regexp_replace(
        trim(translate(cell_text, '−٫٠١٢٣٤٥٦٧٨٩' || chr(160), '-.0123456789 '), E' \t\r\n'),
        ' *(\*+|%)$', '') AS bare
    FROM $coerce_numeric WHERE cell_number IS NULL
), salvaged AS (
    SELECT *, CASE
        WHEN regexp_full_match(bare, '[+-]?[1-9]\d?\d?,\d{3}') THEN NULL
        WHEN regexp_full_match(bare, '[+-]?\d+,\d+') THEN replace(bare, ',', '.')
        WHEN regexp_full_match(bare, '[+-]?[1-9]\d?\d?(,\d{3})+(\.\d+)?') THEN replace(bare, ',', '')
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN bare
    END::DOUBLE AS salvaged_number
    FROM stripped
)
SELECT workbook_id, sheet, row_idx, col_idx, cell_text, salvaged_number
FROM salvaged WHERE isfinite(salvaged_number)
