-- uses: staging_offences
SELECT model_name, column_name, cell AS bad_value, count(*) AS row_count
FROM staging_offences
WHERE check_name = 'accepted_values'
GROUP BY ALL
