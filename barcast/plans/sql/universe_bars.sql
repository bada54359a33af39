-- uses: delivered_bars
SELECT * EXCLUDE (fetched_at)
FROM delivered_bars
WHERE ticker IN (SELECT ticker FROM ticker_universe) AND year(trade_date) BETWEEN 2021 AND 2024
