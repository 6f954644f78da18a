-- Each run's daily gross leverage.
WITH weights AS (
  SELECT DISTINCT run_id, date, barrid, weight FROM run_weights WHERE weight IS NOT NULL
)
SELECT run_id, date, sum(abs(weight)) AS leverage FROM weights GROUP BY run_id, date
