-- uses: fee_weights
SELECT round_even(w_run, 3) AS weight_run, round_even(w_prior, 3) AS weight_prior,
       round_even(w_seasonal, 3) AS weight_seasonal
FROM fee_weights
