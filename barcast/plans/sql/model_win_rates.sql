-- uses: saved_model_performance
SELECT model, count(*) AS tickers, count(*) FILTER (model_rank = 1) AS wins, count(*) FILTER (model_rank <= 3) AS top3,
       wins / tickers AS win_rate, avg(model_rank) AS mean_rank, median(r2) AS median_r2
FROM saved_model_performance
GROUP BY model
