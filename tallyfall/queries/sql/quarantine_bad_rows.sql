-- uses: staging_offences
SELECT model_name, record_id, string_agg(DISTINCT label, ',' ORDER BY label) AS failed_checks,
    count(DISTINCT row_no) - bool_and(check_name = 'unique')::INT AS quarantined_rows
FROM (SELECT *, check_name || ':' || column_name AS label FROM staging_offences WHERE is_declared)
GROUP BY ALL
