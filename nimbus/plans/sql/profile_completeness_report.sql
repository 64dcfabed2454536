-- Per profiled device: which measures exist, surplus or repeated rows, unusable stddevs.
SELECT device,
       bool_or(measure = 'temp') AS has_temp,
       bool_or(measure = 'humd') AS has_humd,
       bool_or(measure = 'pres') AS has_pres,
       count(*) - count(DISTINCT CASE WHEN measure IN ('temp', 'humd', 'pres') THEN measure END) AS extra_rows,
       count(*) FILTER (WHERE stddev < 0 OR isnan(stddev) OR isinf(stddev)) AS bad_stddev,
       bool_or(measure = 'temp') AND bool_or(measure = 'humd') AND bool_or(measure = 'pres')
         AND count(*) = count(DISTINCT CASE WHEN measure IN ('temp', 'humd', 'pres') THEN measure END)
         AND count(*) FILTER (WHERE stddev < 0 OR isnan(stddev) OR isinf(stddev)) = 0 AS complete
FROM device_profiles GROUP BY device
