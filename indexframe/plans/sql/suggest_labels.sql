-- DuckDB measures edits in bytes, so each character of a pair is first given a one-byte stand-in.
WITH pairs AS (
    SELECT *, list_transform([name_good_service, name], lambda text: string_split(
                  trim(regexp_replace(lower(text), '[[:space:]\x{A0}]+', ' ', 'g'), ' '), '')) AS letters
    FROM $unmatched_labels JOIN $lookups ON kind = lookup_kind
    WHERE name_good_service IS NOT NULL
), coded AS (
    SELECT *, list_transform(letters, lambda text: array_to_string(list_transform(
                  text, lambda letter: IF(letter = '', '', chr(list_position(alphabet, letter)))), ''))
              AS bytes
    FROM (SELECT *, list_distinct(flatten(letters)) AS alphabet FROM pairs)
), measured AS (
    SELECT *, levenshtein(bytes[1], bytes[2])::INT AS edits FROM coded
)
SELECT lookup_kind, code_good_service, name_good_service, IF(edits <= 5, code, NULL) AS suggested_code,
       IF(edits <= 5, short_name, NULL) AS suggested_label, IF(edits <= 5, edits, NULL) AS distance
FROM measured
QUALIFY row_number() OVER (
    PARTITION BY lookup_kind, code_good_service, name_good_service
    ORDER BY edits, code <> code_good_service, line_no) = 1
