SELECT * FROM state_history
WHERE CASE WHEN isnan(latitude) THEN NULL ELSE latitude END BETWEEN 24.4 AND 49.4 AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END BETWEEN -125.0 AND -66.9
