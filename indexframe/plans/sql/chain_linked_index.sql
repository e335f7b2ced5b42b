WITH RECURSIVE indexes AS MATERIALIZED $corrected_groups, newest AS (
    SELECT * FROM basket_weights WHERE regexp_full_match(code_good_service, '0[1-9]|1[0-3]')
    QUALIFY row_number() OVER (PARTITION BY area_id, basket_year, code_good_service
                               ORDER BY published_at DESC, weight_id DESC) = 1
), baskets AS (
    SELECT * FROM newest WHERE weight > 0
    QUALIFY count(*) OVER (PARTITION BY area_id, basket_year) = 13
), priced AS (
    SELECT area_id, m.date_month, basket_year, d.date_month AS december,
           sum(weight * m.cpi_index) / sum(weight * d.cpi_index) AS link_ratio
    FROM indexes m
    JOIN indexes d USING (area_id, code_good_service)
    JOIN baskets USING (area_id, code_good_service)
    WHERE d.date_month = make_date(year(m.date_month) - 1, 12, 1)
      AND basket_year <= year(m.date_month)
    GROUP BY ALL HAVING count(*) = 13
), links AS MATERIALIZED (
    SELECT * FROM priced
    QUALIFY basket_year = max(basket_year) OVER (PARTITION BY area_id, date_month)
), chained AS (
    SELECT area_id, date_month, basket_year, december AS base_month, link_ratio,
           100 * link_ratio AS chained_index
    FROM links l
    WHERE NOT EXISTS (FROM links e WHERE e.area_id = l.area_id AND e.date_month = l.december)
    UNION ALL
    SELECT l.area_id, l.date_month, l.basket_year, base_month, l.link_ratio,
           chained_index * l.link_ratio
    FROM links l JOIN chained c ON c.area_id = l.area_id AND c.date_month = l.december
), overall AS (
    SELECT * FROM indexes WHERE code_good_service = '0999'
)
SELECT c.*, 100 * m.cpi_index / b.cpi_index AS printed_index
FROM chained c
LEFT JOIN overall m ON m.area_id = c.area_id AND m.date_month = c.date_month
LEFT JOIN overall b ON b.area_id = c.area_id AND b.date_month = c.base_month
