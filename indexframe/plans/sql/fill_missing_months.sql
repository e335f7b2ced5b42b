WITH usable AS $usable, calendar AS (
    SELECT area_id, sheet_kind, code_good_service,
           unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM usable GROUP BY area_id, sheet_kind, code_good_service
)
SELECT c.area_id, c.sheet_kind, c.code_good_service,
       make_date((c.month_no - 1) // 12, (c.month_no - 1) % 12 + 1, 1) AS date_month,
       b.month_no < c.month_no AS is_filled, b.cpi_index AS carried_index,
       IF(is_filled,
          (b.cpi_index * (a.month_no - c.month_no) + a.cpi_index * (c.month_no - b.month_no))
              / (a.month_no - b.month_no),
          b.cpi_index) AS interpolated_index
FROM calendar c
ASOF JOIN usable b
  ON b.area_id = c.area_id AND b.sheet_kind = c.sheet_kind
 AND b.code_good_service = c.code_good_service AND b.month_no <= c.month_no
ASOF JOIN usable a
  ON a.area_id = c.area_id AND a.sheet_kind = c.sheet_kind
 AND a.code_good_service = c.code_good_service AND a.month_no >= c.month_no
