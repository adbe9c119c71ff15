-- uses: agent_time
SELECT agent, period,
       CASE WHEN shift_hours <> 0 THEN talk / (shift_hours * 3600.0) END AS occupancy,
       CASE WHEN shift_hours <> 0 THEN attempts / shift_hours END AS attempts_per_hour,
       CASE WHEN days <> 0 THEN attempts / days END AS attempts_per_day
FROM agent_time
