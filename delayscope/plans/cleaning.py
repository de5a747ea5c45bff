"""Raw report feed to the cleaned incident table, and the checks around it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.delay import first_two_digits_minutes
from delayscope.functions.text import normalize_company
from delayscope.functions.time import parse_event_time
from delayscope.operators.categories import category_mapping, index_categories
from delayscope.operators.columns import cast_columns, drop_incomplete, drop_sentinel, keep_columns
from delayscope.operators.profile import missing_audit
from delayscope.schema import CATEGORY_COLUMNS, REPORT_KEY, REQUIRED_COLUMNS
from delayscope.session import load_table, new_work_dir
from delayscope.sources.csvfiles import write_csv
from delayscope.sources.feed import NUMBER_TYPES, apply_types, bind_by_name, read_export_files, well_formed


def prepare_incidents(raw: DataFrame, keep: Sequence[str] = (REPORT_KEY,)) -> DataFrame:
    """Every cleaning step before the category codes.

    Keeps the eight required columns (plus ``keep``) in feed order, drops rows
    missing any of them, drops delay text equal to ``nan`` in any case, reads
    ``delay_min`` by the standard rule and drops rows where none could be read,
    parses ``occurred_at`` (bad text gives NULL and the row stays), adds
    ``company_norm`` and stores both measures as doubles.  All steps are
    narrow: Spark fuses them into one generated stage with the scan.
    """
    df = keep_columns(raw, list(REQUIRED_COLUMNS) + list(keep))
    df = drop_incomplete(df, REQUIRED_COLUMNS)
    df = drop_sentinel(df, "delay_raw", ("nan",))
    df = df.withColumn("delay_min", first_two_digits_minutes("delay_raw"))
    df = drop_incomplete(df, ["students", "delay_min"])
    df = df.withColumns(
        {
            "occurred_at": parse_event_time("occurred_raw"),
            "company_norm": normalize_company("company"),
        }
    )
    return cast_columns(df, {"students": "double", "delay_min": "double"})


def clean_incidents(
    raw: DataFrame, keep: Sequence[str] = (REPORT_KEY,), keep_metadata: bool = False
) -> tuple[DataFrame, StringIndexerModel]:
    """The cleaned incident table with borough and reason codes, and the fitted
    code dictionaries."""
    return index_categories(prepare_incidents(raw, keep), CATEGORY_COLUMNS, keep_metadata=keep_metadata)


def cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned incident table built from ``delay_reports``."""
    cleaned, _ = clean_incidents(load_table(spark, data_dir, "delay_reports"))
    return cleaned


def incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned incident rows without category codes.

    Coding drops no row (every kept row has both labels), so jobs that do not
    use the codes read these rows and skip the indexer's counting pass.
    """
    return prepare_incidents(load_table(spark, data_dir, "delay_reports"))


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the report feed into a fresh folder: the stored
    table has one row per surviving raw row, repeats kept."""
    return run_cleaning(spark, load_table(spark, data_dir, "delay_reports"), new_work_dir(spark, "cleaned"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and reason code dictionaries with each label's row count."""
    return category_mapping(cleaned_reports(spark, data_dir), CATEGORY_COLUMNS)


def _distinct_text(raw: DataFrame, column: str, out: str, expr) -> DataFrame:
    counted = raw.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(column, expr(column).alias(out), "rows")


def delay_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delay text with the minutes the standard rule reads."""
    raw = load_table(spark, data_dir, "delay_reports")
    return _distinct_text(raw, "delay_raw", "delay_min", first_two_digits_minutes)


def time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident time text with its parsed timestamp."""
    raw = load_table(spark, data_dir, "delay_reports")
    return _distinct_text(raw, "occurred_raw", "occurred_at", parse_event_time)


def company_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct company text with its normalised name."""
    raw = load_table(spark, data_dir, "delay_reports")
    return _distinct_text(raw, "company", "company_norm", normalize_company)


def _stage_flags(raw: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    not_nan = complete & (F.lower("delay_raw") != "nan")
    parsed = not_nan & first_two_digits_minutes("delay_raw").isNotNull()
    unparsed_time = parsed & parse_event_time("occurred_raw").isNull()
    return raw.select(
        complete.alias("complete"),
        not_nan.alias("not_nan"),
        parsed.alias("delay_parsed"),
        unparsed_time.alias("time_unparsed"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step, all counted in one scan.

    The last step counts rows that carry both category codes; codes exist for
    every label of the kept rows, so it equals the parsed-delay step.
    """
    raw = load_table(spark, data_dir, "delay_reports")
    flags = _stage_flags(raw)
    totals = flags.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if("complete").alias("complete"),
        F.count_if("not_nan").alias("not_nan"),
        F.count_if("delay_parsed").alias("delay_parsed"),
        F.count_if("time_unparsed").alias("time_unparsed"),
    )
    steps = ["raw", "complete", "not_nan", "delay_parsed", "time_unparsed"]
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("seq"), F.lit(s).alias("step"), F.col(s).alias("rows"))
                    for i, s in enumerate(steps)
                ],
                F.struct(F.lit(6).alias("seq"), F.lit("encoded").alias("step"), F.col("delay_parsed").alias("rows")),
            )
        )
    )
    return stacked


def issue_column() -> F.Column:
    """The first failed validation check of a raw report row, or NULL."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, "missing_field")
        .when(F.lower("delay_raw") == "nan", "nan_delay")
        .when(~F.col("delay_raw").rlike("[0-9]"), "unparsed_delay")
        .when(parse_event_time("occurred_raw").isNull(), "unparsed_time")
    )


def quarantine_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the raw rows to a cleaned and a quarantine table in a fresh folder,
    and return every row's report key and the first check it fails."""
    raw = load_table(spark, data_dir, "delay_reports")
    run_quarantine(spark, raw, new_work_dir(spark, "quarantine"))
    return raw.select("report_id", "updated_at", issue_column().alias("issue"))


MISSING_AUDIT_COLUMNS = (
    "school_year",
    "route",
    "reason",
    "occurred_raw",
    "borough",
    "company",
    "delay_raw",
    "students",
    "delay_min",
    "occurred_at",
    "company_norm",
)


def missing_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the cleaned table before coding."""
    prepared = prepare_incidents(load_table(spark, data_dir, "delay_reports"))
    return missing_audit(prepared, MISSING_AUDIT_COLUMNS)


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The cleaning job with its side outputs, under ``out_dir``:

    * ``cleaned/`` -- the cleaned table (Parquet, written in parallel);
    * ``missing_audit/`` -- missing values per column before coding;
    * ``category_codes/`` -- the borough and reason code dictionaries.

    The two small tables are single CSV files with a header.  Every output is
    replaced whole, so the job can be rerun after a stop.  Returns the stored
    cleaned table.
    """
    prepared = prepare_incidents(raw)
    coded, _ = index_categories(prepared, CATEGORY_COLUMNS)
    coded.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    stored = spark.read.parquet(f"{out_dir}/cleaned")
    write_csv(missing_audit(stored.drop("borough_idx", "reason_idx"), MISSING_AUDIT_COLUMNS), f"{out_dir}/missing_audit", mode="overwrite")
    write_csv(category_mapping(stored, CATEGORY_COLUMNS), f"{out_dir}/category_codes", mode="overwrite")
    return stored


def clean_export_files(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Clean the CSV export files under ``export_dir``, each read under its own
    header, and store the outputs of :func:`run_cleaning` under ``out_dir``."""
    tokens = read_export_files(spark, export_dir)
    reports = apply_types(bind_by_name(tokens.where(well_formed(tokens))), NUMBER_TYPES)
    return run_cleaning(spark, reports.select(REPORT_KEY, *REQUIRED_COLUMNS), out_dir)


def run_quarantine(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate every raw row and route it: rows that pass (an unparsable
    incident time is kept, as cleaning keeps it) go through cleaning to
    ``cleaned/``; the others go to ``quarantine/`` with the first check they
    fail.  Both tables are replaced whole.  Returns the quarantine table."""
    checked = raw.withColumn("issue", issue_column())
    passing = checked.where(F.col("issue").isNull() | (F.col("issue") == "unparsed_time")).drop("issue")
    cleaned, _ = clean_incidents(passing)
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    failing = checked.where(F.col("issue").isNotNull() & (F.col("issue") != "unparsed_time"))
    failing.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")

# DuckDB statements of what the jobs above return, over the stored tables
# registered as views under their names.  They are the jobs' tests.

# Cleaned rows before codes.
PREPARED_SQL = r"""
SELECT report_id, school_year, route, reason, occurred_raw, borough, company, delay_raw,
       CAST(students AS DOUBLE) AS students,
       CAST(delay_min AS DOUBLE) AS delay_min,
       CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]')
            THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
       replace(replace(lower(regexp_replace(company, '(?s)\s*\(.*$', '')), '''', ''), '"', '') AS company_norm
FROM (
  SELECT *, TRY_CAST(substr(regexp_replace(delay_raw, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) AS delay_min
  FROM delay_reports
  WHERE school_year IS NOT NULL AND route IS NOT NULL AND reason IS NOT NULL AND occurred_raw IS NOT NULL
    AND borough IS NOT NULL AND company IS NOT NULL AND delay_raw IS NOT NULL AND students IS NOT NULL
    AND lower(delay_raw) <> 'nan'
) AS complete
WHERE delay_min IS NOT NULL
"""

# The cleaned table with its category codes.
CLEANED_SQL = f"""
WITH prepared AS ({PREPARED_SQL}),
borough_codes AS (
  SELECT borough, CAST(row_number() OVER (ORDER BY count(*) DESC, borough) - 1 AS DOUBLE) AS borough_idx
  FROM prepared GROUP BY borough
),
reason_codes AS (
  SELECT reason, CAST(row_number() OVER (ORDER BY count(*) DESC, reason) - 1 AS DOUBLE) AS reason_idx
  FROM prepared GROUP BY reason
)
SELECT p.*, b.borough_idx, r.reason_idx
FROM prepared p JOIN borough_codes b USING (borough) JOIN reason_codes r USING (reason)
"""

CLEAN_REPORTS_SQL = f"""
WITH cleaned AS ({CLEANED_SQL})
SELECT report_id, school_year, route, reason, occurred_raw, borough, company, delay_raw, students,
       delay_min, occurred_at, company_norm, borough_idx, reason_idx
FROM cleaned
"""

CATEGORY_MAPPING_SQL = f"""
WITH cleaned AS ({CLEANED_SQL})
SELECT 'borough' AS column_name, borough AS label, max(borough_idx) AS code, count(*) AS rows
FROM cleaned GROUP BY borough
UNION ALL
SELECT 'reason', reason, max(reason_idx), count(*) FROM cleaned GROUP BY reason
"""

EXTRACT_DELAY_SQL = r"""
SELECT delay_raw,
       TRY_CAST(substr(regexp_replace(delay_raw, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) AS delay_min,
       count(*) AS rows
FROM delay_reports GROUP BY delay_raw
"""

PARSE_EVENT_TIME_SQL = r"""
SELECT occurred_raw,
       CASE WHEN regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]')
            THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
       count(*) AS rows
FROM delay_reports GROUP BY occurred_raw
"""

NORMALIZE_COMPANY_SQL = r"""
SELECT company,
       replace(replace(lower(regexp_replace(company, '(?s)\s*\(.*$', '')), '''', ''), '"', '') AS company_norm,
       count(*) AS rows
FROM delay_reports GROUP BY company
"""

CLEANING_FUNNEL_SQL = r"""
WITH flags AS (
  SELECT complete, not_nan, delay_parsed,
         delay_parsed AND NOT coalesce(regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]')
              AND try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) AS time_unparsed
  FROM (
    SELECT *, not_nan AND TRY_CAST(substr(regexp_replace(delay_raw, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) IS NOT NULL AS delay_parsed
    FROM (
      SELECT *, complete AND lower(delay_raw) <> 'nan' AS not_nan
      FROM (
        SELECT *, (school_year IS NOT NULL AND route IS NOT NULL AND reason IS NOT NULL AND occurred_raw IS NOT NULL
                   AND borough IS NOT NULL AND company IS NOT NULL AND delay_raw IS NOT NULL AND students IS NOT NULL) AS complete
        FROM delay_reports
      ) a
    ) b
  ) c
)
SELECT 1 AS seq, 'raw' AS step, count(*) AS rows FROM flags
UNION ALL SELECT 2, 'complete', count(*) FILTER (WHERE complete) FROM flags
UNION ALL SELECT 3, 'not_nan', count(*) FILTER (WHERE not_nan) FROM flags
UNION ALL SELECT 4, 'delay_parsed', count(*) FILTER (WHERE delay_parsed) FROM flags
UNION ALL SELECT 5, 'time_unparsed', count(*) FILTER (WHERE time_unparsed) FROM flags
UNION ALL SELECT 6, 'encoded', count(*) FILTER (WHERE delay_parsed) FROM flags
"""

QUARANTINE_SQL = r"""
SELECT report_id, timezone('UTC', updated_at) AS updated_at,
  CASE
    WHEN school_year IS NULL OR route IS NULL OR reason IS NULL OR occurred_raw IS NULL OR borough IS NULL
         OR company IS NULL OR delay_raw IS NULL OR students IS NULL THEN 'missing_field'
    WHEN lower(delay_raw) = 'nan' THEN 'nan_delay'
    WHEN NOT regexp_matches(delay_raw, '[0-9]') THEN 'unparsed_delay'
    WHEN NOT coalesce(regexp_full_match(occurred_raw, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]')
              AND try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL, false) THEN 'unparsed_time'
  END AS issue
FROM delay_reports
"""

MISSING_AUDIT_SQL = f"""
WITH prepared AS ({PREPARED_SQL}),
counts AS (
  SELECT count(*) FILTER (WHERE school_year IS NULL) AS school_year,
         count(*) FILTER (WHERE route IS NULL) AS route,
         count(*) FILTER (WHERE reason IS NULL) AS reason,
         count(*) FILTER (WHERE occurred_raw IS NULL) AS occurred_raw,
         count(*) FILTER (WHERE borough IS NULL) AS borough,
         count(*) FILTER (WHERE company IS NULL) AS company,
         count(*) FILTER (WHERE delay_raw IS NULL) AS delay_raw,
         count(*) FILTER (WHERE students IS NULL OR isnan(students)) AS students,
         count(*) FILTER (WHERE delay_min IS NULL OR isnan(delay_min)) AS delay_min,
         count(*) FILTER (WHERE occurred_at IS NULL) AS occurred_at,
         count(*) FILTER (WHERE company_norm IS NULL) AS company_norm
  FROM prepared
)
SELECT column_name, missing, missing > 0 AS any_missing
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing)
"""
