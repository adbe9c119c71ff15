-- uses: activity_clean
SELECT period, day, count(DISTINCT agent)::BIGINT AS agents FROM activity_clean WHERE day IS NOT NULL GROUP BY period, day
