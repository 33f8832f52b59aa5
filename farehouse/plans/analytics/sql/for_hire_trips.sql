-- uses: backfill_fhv_history
SELECT *,
    nullif(upper(regexp_extract(vendorid, '^ *([A-Za-z]\d+) *$', 1)), '') AS base,
    nullif(upper(regexp_extract(store_and_fwd_flag, '^ *([A-Za-z]\d+) *$', 1)), '') AS affiliate
FROM backfill_fhv_history
