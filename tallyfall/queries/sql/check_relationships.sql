-- uses: staging_offences
SELECT model_name, column_name, cell AS missing_id, count(*) AS row_count
FROM staging_offences
WHERE check_name = 'relationships'
GROUP BY ALL
