WITH changes AS (
    SELECT * FROM $current
    WHERE sheet_kind = 'groups' AND pct_change IS NOT NULL
      AND regexp_full_match(code_good_service, '0[1-9]|1[0-3]')
)
SELECT area_id, f.code_good_service AS follower_code,
       date_diff('month', t.date_month, f.date_month)::INT AS lag_months, count(*) AS pair_count,
       CASE WHEN max(f.pct_change) - min(f.pct_change) >= 1e-9
             AND max(t.pct_change) - min(t.pct_change) >= 1e-9
            THEN corr(f.pct_change, t.pct_change) END AS correlation
FROM changes f JOIN changes t USING (area_id)
WHERE t.code_good_service = '07' AND f.code_good_service <> '07' AND lag_months BETWEEN 0 AND 3
GROUP BY ALL HAVING count(*) >= 12
