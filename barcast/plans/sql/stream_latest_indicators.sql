-- uses: latest_indicators
SELECT * FROM latest_indicators
