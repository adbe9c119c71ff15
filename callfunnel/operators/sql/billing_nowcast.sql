-- uses: fee_projections fee_weights
SELECT j.series, j.current_month AS month,
       round_even(coalesce(j.actual, 0.0), 0)::BIGINT AS actual,
       round_even(greatest(w.w_run * j.run + w.w_prior * j.prev + w.w_seasonal * j.run, coalesce(j.actual, 0.0)), 0)::BIGINT AS projection,
       round_even(greatest(j.run, coalesce(j.actual, 0.0)), 0)::BIGINT AS low,
       round_even(j.run, 0)::BIGINT AS high,
       round_even(w.w_run, 3) AS weight_run, round_even(w.w_prior, 3) AS weight_prior,
       round_even(w.w_seasonal, 3) AS weight_seasonal, round_even(w.f, 4) AS fraction
FROM fee_projections j CROSS JOIN fee_weights w
