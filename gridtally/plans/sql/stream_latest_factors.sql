-- uses: latest_factors
SELECT * FROM latest_factors
