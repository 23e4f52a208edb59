SELECT source_sample, chr, start, ['x'] AS reasons FROM fast_impute_run WHERE false
