-- Per trading date: records delivered (copies included), distinct assets, late records and the last delivery.
SELECT date, count(*) AS records, count(DISTINCT barrid) AS assets,
  count(CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) - date > 1 THEN 1 END) AS late_records,
  max(loaded_at) AS last_loaded_at
FROM asset_days GROUP BY date
