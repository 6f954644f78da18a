-- Each run's 252-date trailing mean of daily two-sided turnover.
WITH weights AS (
  SELECT DISTINCT run_id, date, barrid, weight FROM run_weights WHERE weight IS NOT NULL
), changes AS (
  SELECT run_id, date, abs(weight - lag(weight) OVER (PARTITION BY run_id, barrid ORDER BY date)) AS chg FROM weights
), daily AS (
  SELECT run_id, date, coalesce(sum(chg), 0) AS t FROM changes GROUP BY run_id, date
)
SELECT run_id, date, CASE WHEN row_number() OVER (PARTITION BY run_id ORDER BY date) >= 252
  THEN avg(t) OVER (PARTITION BY run_id ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END AS rolling_turnover
FROM daily
