SELECT * FROM fast_impute_run
