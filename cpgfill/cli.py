"""Command-line run over a folder of BED call files, for spark-submit.

    spark-submit cpgfill/cli.py --input calls/ --ref sites.parquet --output out/ [--exclude excl.parquet]
        [--name pattern,pattern] [--minCov 10] [--maxDistance 1000] [--no-collapse]
        [--machineLearning --runTime 3600 --maxModels 20]

Writes one tab-separated file per sample under ``--output``, and the lines that could not be
parsed to the Parquet folder ``_quarantine`` there; their number is reported.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cpgfill.operators import interpolate
from cpgfill.plans import ml
from cpgfill.plans.context import Run
from cpgfill.plans.observations import unmerged_observations
from cpgfill.plans.sitelists import require_clean_site_list
from cpgfill.sources import bedfiles, sinks
from cpgfill.sources.tables import read_exclusion_list, read_site_list


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cpgfill", description="Fill gaps in DNA methylation calls.")
    p.add_argument("-i", "--input", required=True, help="folder of .bed call files")
    p.add_argument("-n", "--name", default=None, help="comma-separated patterns choosing files")
    p.add_argument("-e", "--exclude", default=None, help="Parquet list of sites to leave out")
    p.add_argument("-o", "--output", required=True, help="output folder")
    p.add_argument("-r", "--ref", required=True, help="Parquet list of all known sites")
    p.add_argument("-c", "--minCov", type=int, default=10, help="lowest usable coverage, inclusive")
    p.add_argument("-d", "--maxDistance", type=int, default=1000, help="neighbour limit; 0 or less turns it off")
    p.add_argument("-k", "--no-collapse", dest="collapse", action="store_false", help="do not merge strands")
    p.add_argument("-x", "--machineLearning", action="store_true", help="fill gaps with per-sample models")
    p.add_argument("-t", "--runTime", type=float, default=3600.0, help="model search budget per run, seconds")
    p.add_argument("-m", "--maxModels", type=int, default=20, help="model limit, not counting the ensemble")
    p.add_argument("--no-check", dest="check", action="store_false",
                   help="skip the site-list validation before the run")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    calls, samples, bad_lines = bedfiles.read_bed_folder(spark, args.input, args.name)
    sites = read_site_list(spark, args.ref)
    if args.check:
        require_clean_site_list(sites)
    excluded = read_exclusion_list(spark, args.exclude) if args.exclude else None
    observed = None
    if not args.collapse:
        observed = unmerged_observations(calls.dropDuplicates())
    job = Run(spark, args.input, min_coverage=args.minCov, sample_calls=calls, samples=samples,
              observed=observed, sites=sites, excluded=excluded)
    if args.machineLearning:
        result = ml.ml_impute(job, args.maxDistance, models_out=f"{args.output}/_models",
                              max_models=args.maxModels, max_runtime_secs=args.runTime)
    else:
        result = interpolate.fast_impute(job.gaps_fast, args.maxDistance)
    sinks.write_sample_files(result, args.output, samples)
    quarantine = f"{args.output}/_quarantine"
    bad_lines.write.mode("overwrite").parquet(quarantine)
    if bad := spark.read.parquet(quarantine).count():
        print(f"{bad} lines could not be parsed; see {quarantine}", file=sys.stderr)
    return result


def main(argv=None) -> None:
    spark = SparkSession.builder.appName("cpgfill").getOrCreate()
    run(spark, parse_args(argv))


if __name__ == "__main__":
    main()
