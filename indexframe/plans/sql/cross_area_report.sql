WITH lead_area AS (
    SELECT area_id, max(date_month) AS date_month FROM $readings WHERE sheet_kind = 'groups'
    GROUP BY area_id ORDER BY count(*) DESC, area_id LIMIT 1
), lines AS (
    SELECT area_id, date_month, map(list(code_good_service), list(cpi_index)) AS figure
    FROM $current WHERE sheet_kind = 'groups' GROUP BY ALL
), ranking AS (
    SELECT list(code ORDER BY figure[code] DESC NULLS LAST, code) AS codes
    FROM lines JOIN lead_area USING (area_id, date_month),
         unnest(['01', '03', '04', '05', '06', '07', '08', '09', '10', '11']) candidates(code)
)
SELECT area_id, date_month, strftime(date_month, '%B %Y') AS date_label,
       array_to_string(codes, ',') AS ranked_codes, figure['0999'] AS all_items,
       figure[codes[1]] AS rank_01, figure[codes[2]] AS rank_02, figure[codes[3]] AS rank_03,
       figure[codes[4]] AS rank_04, figure[codes[5]] AS rank_05, figure[codes[6]] AS rank_06,
       figure[codes[7]] AS rank_07, figure[codes[8]] AS rank_08, figure[codes[9]] AS rank_09,
       figure[codes[10]] AS rank_10, figure['12+13'] AS miscellaneous
FROM lines, ranking
