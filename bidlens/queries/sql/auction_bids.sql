-- uses: first_deliveries
SELECT * EXCLUDE (firstFolder) FROM first_deliveries
