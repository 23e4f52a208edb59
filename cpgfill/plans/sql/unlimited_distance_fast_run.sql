SELECT source_sample, chr, start, "end", strand, sample, methylation, total_coverage FROM fast_all
