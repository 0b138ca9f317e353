-- uses: monthly_consumption
SELECT * FROM monthly_consumption
