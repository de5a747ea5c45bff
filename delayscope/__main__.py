"""Command line: run a batch job over a data folder and store its outputs.

    python -m delayscope refresh    <data_dir> <out_dir>   # cleaned table + 13 reports
    python -m delayscope clean      <data_dir> <out_dir>   # cleaned table, missing check, codes
    python -m delayscope quarantine <data_dir> <out_dir>   # cleaned rows + quarantined rows
    python -m delayscope profile    <data_dir> <out_dir>   # every profile table
    python -m delayscope model      <data_dir> <out_dir>   # grid, predictions, RMSE, importances

On a cluster, install the package (``pip install .``) and pass this file to
``spark-submit`` with the same arguments.  The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings
(``spark.checkpoint.dir`` above all) are taken from spark-submit or the
environment's defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from delayscope.plans import cleaning, model, outputs, profiling
from delayscope.session import load_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="delayscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["refresh", "clean", "quarantine", "profile", "model"])
    parser.add_argument("data_dir", help="folder holding delay_reports.parquet and the other tables")
    parser.add_argument("out_dir", help="folder to write the job's outputs into (replaced whole)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"delayscope-{args.job}").getOrCreate()
    raw = load_table(spark, args.data_dir, "delay_reports")
    if args.job == "refresh":
        outputs.refresh(spark, raw, args.out_dir).show(truncate=False)
    elif args.job == "clean":
        print(cleaning.run_cleaning(spark, raw, args.out_dir).count(), "cleaned rows")
    elif args.job == "quarantine":
        print(cleaning.run_quarantine(spark, raw, args.out_dir).count(), "quarantined rows")
    elif args.job == "profile":
        profiling.run_profiling(cleaning.cleaned_reports(spark, args.data_dir), args.out_dir)
    else:
        model.run_model(spark, cleaning.cleaned_reports(spark, args.data_dir), args.out_dir).show()


if __name__ == "__main__":
    main()
