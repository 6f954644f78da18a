-- Records per delivery lag in days and their share.
SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS lag_days, count(*) AS records,
  count(*) / sum(count(*)) OVER () AS share
FROM asset_days GROUP BY 1
