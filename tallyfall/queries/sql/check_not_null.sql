-- uses: staging_offences
SELECT model_name, column_name, record_id, count(*) AS row_count
FROM staging_offences
WHERE check_name = 'not_null'
GROUP BY ALL
