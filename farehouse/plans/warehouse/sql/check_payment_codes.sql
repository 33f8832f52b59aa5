-- uses: staged_models
SELECT model, payment_type, count(*) AS n_records
FROM staged_models
WHERE payment_type NOT BETWEEN 1 AND 5
GROUP BY ALL
