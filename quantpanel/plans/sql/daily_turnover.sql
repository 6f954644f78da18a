-- Each run's daily two-sided turnover against each asset's previous weight in the run.
WITH weights AS (
  SELECT DISTINCT run_id, date, barrid, weight FROM run_weights WHERE weight IS NOT NULL
), changes AS (
  SELECT run_id, date, abs(weight - lag(weight) OVER (PARTITION BY run_id, barrid ORDER BY date)) AS chg FROM weights
)
SELECT run_id, date, coalesce(sum(chg), 0) AS two_sided_turnover FROM changes GROUP BY run_id, date
