-- uses: staged_trips
SELECT concat('stage_', lower(service_type), '_trips') AS model, * FROM staged_trips
