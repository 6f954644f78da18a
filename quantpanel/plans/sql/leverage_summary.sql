-- Per run: count, mean, min, max and deviation of daily leverage.
WITH weights AS (
  SELECT DISTINCT run_id, date, barrid, weight FROM run_weights WHERE weight IS NOT NULL
), lev AS (
  SELECT run_id, date, sum(abs(weight)) AS leverage FROM weights GROUP BY run_id, date
)
SELECT run_id, count(*) AS n_obs, avg(leverage) AS mean_leverage, min(leverage) AS min_leverage, max(leverage) AS max_leverage,
  stddev_samp(leverage) AS std_leverage FROM lev GROUP BY run_id
