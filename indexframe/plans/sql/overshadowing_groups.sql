WITH peaks AS (
    SELECT area_id, code_good_service, max(cpi_index) AS peak_index FROM $usable
    WHERE sheet_kind = 'groups' AND regexp_full_match(code_good_service, '0[1-9]|1[0-3]') GROUP BY ALL
), compared AS (
    SELECT *, (SELECT max(o.peak_index) FROM peaks o
               WHERE o.area_id = p.area_id AND o.code_good_service <> p.code_good_service) AS others_peak
    FROM peaks p
)
SELECT *, peak_index / others_peak AS peak_ratio,
       coalesce(peak_index >= 2 * others_peak, false) AS overshadows
FROM compared
