WITH payments AS (
    SELECT o_orderkey, c_nationkey::BIGINT + 1 AS area_id, o_totalprice,
           (date_trunc('month', o_orderdate) + INTERVAL 25 YEAR)::DATE AS date_month
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
), overall AS (
    SELECT area_id AS index_area, date_month AS index_month, cpi_index AS deflator
    FROM $corrected_groups WHERE code_good_service = '0999'
)
SELECT o_orderkey, area_id, date_month, o_totalprice, index_month, deflator,
       100 * o_totalprice / deflator AS real_amount
FROM payments LEFT JOIN overall ON index_area = area_id AND index_month <= date_month
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY index_month DESC) = 1
