-- uses: zone_dimension
SELECT * FROM zone_dimension WHERE borough <> 'Unknown'
