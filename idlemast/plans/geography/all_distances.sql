-- Brute force, for test data only: the miles from every row of probes to every row of targets.
-- The caller defines those two tables.
SELECT probe, target,
       2 * 3958.8 * asin(least(1, sqrt(
           sin(radians(target.latitude - probe.latitude) / 2) ** 2
           + cos(radians(probe.latitude)) * cos(radians(target.latitude))
             * sin(radians(target.longitude - probe.longitude) / 2) ** 2))) AS distance
FROM (FROM probes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) probe,
     (FROM targets WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) target
