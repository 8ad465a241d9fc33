CASE WHEN $1 IS NULL THEN 0.5 ELSE round_even((0.5 + least(abs($1), 6) / 6 * 0.49) * 100, 0) / 100 END
