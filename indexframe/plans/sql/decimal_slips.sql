WITH powers AS (
    SELECT *, round(log10(cpi_index / chained_index)) AS power
    FROM $chain_published_changes WHERE cpi_index > 0 AND chained_index > 0
), majorities AS (
    SELECT workbook_id, sheet_kind, code_good_service, anchor_month, power AS usual_power
    FROM powers
    GROUP BY workbook_id, sheet_kind, code_good_service, anchor_month, power
    QUALIFY 2 * count(*) > sum(count(*)) OVER (
        PARTITION BY workbook_id, sheet_kind, code_good_service, anchor_month)
)
SELECT workbook_id, sheet_kind, code_good_service, date_month, cpi_index,
       (power - usual_power)::INT AS places,
       cpi_index / 10 ** (power - usual_power) AS corrected_index
FROM powers JOIN majorities USING (workbook_id, sheet_kind, code_good_service, anchor_month)
WHERE power <> usual_power AND abs(cpi_index / chained_index / 10 ** power - 1) <= 0.05
