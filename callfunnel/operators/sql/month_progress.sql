-- uses: fee_progress
SELECT current_month, n::BIGINT AS days_so_far, round_even(big_d, 1) AS mean_days, round_even(f, 4) AS fraction
FROM fee_progress
