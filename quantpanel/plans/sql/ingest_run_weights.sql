-- Distinct weights of known runs and assets within the run's window.
SELECT DISTINCT w.run_id, w.date, w.barrid, w.weight
FROM run_weights w JOIN backtest_runs r ON r.run_id = w.run_id AND w.date BETWEEN r.start_date AND r.end_date
WHERE w.weight IS NOT NULL AND NOT isnan(w.weight) AND w.barrid IN (SELECT barrid FROM asset_days)
