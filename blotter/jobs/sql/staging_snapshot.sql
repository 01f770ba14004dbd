SELECT * FROM crime_staging
