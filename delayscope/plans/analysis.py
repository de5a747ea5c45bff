"""Further analyses of the cleaned incident table and of current reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.delay import delay_minutes_by_unit, first_two_digits_minutes
from delayscope.functions.text import company_code, normalize_company
from delayscope.functions.time import first_school_year, parse_event_time
from delayscope.operators import sequence
from delayscope.operators.graph import key_components
from delayscope.operators.quantiles import approx_percentiles, exact_percentiles, percentile_columns
from delayscope.plans.cleaning import CLEANED_SQL, PREPARED_SQL, incident_rows, prepare_incidents
from delayscope.plans.versions import CURRENT_REPORTS_SQL, current_reports
from delayscope.session import ensure_checkpoint_dir, load_table, materialize


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_rows(spark, data_dir).where(F.col("occurred_at").isNotNull())


def company_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised company: incidents, mean delay, students, routes, share."""
    cleaned = incident_rows(spark, data_dir)
    per_company = cleaned.groupBy("company_norm").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("delay_min").alias("average_delay"),
        F.sum("students").alias("students_total"),
        F.count_distinct("route").alias("routes"),
    )
    # The table's row count is a scalar subquery, evaluated once.
    total = cleaned.agg(F.count(F.lit(1))).scalar()
    return per_company.select(
        "company_norm",
        "incidents",
        "average_delay",
        "students_total",
        "routes",
        (F.col("incidents") / total).alias("share_of_incidents"),
    )


def borough_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean delay by borough, year and month with subtotals."""
    timed = _timed(spark, data_dir).select(
        "borough", F.year("occurred_at").alias("year"), F.month("occurred_at").alias("month"), "delay_min"
    )
    rolled = timed.rollup("borough", "year", "month").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("delay_min").alias("average_delay"),
        F.grouping_id("borough", "year", "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "year")
        .when(F.col("_gid") == 3, "borough")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "borough",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "incidents",
        "average_delay",
    )


def reason_share_by_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, mean delay and share of each reason within its school year.

    The year totals come from a window over the (school year, reason) counts,
    a few rows per year, not over incidents.
    """
    cleaned = incident_rows(spark, data_dir)
    counts = cleaned.groupBy("school_year", "reason").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("delay_min").alias("average_delay")
    )
    year_total = F.sum("incidents").over(Window.partitionBy("school_year"))
    return counts.withColumn("share", F.col("incidents") / year_total)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean delay by weekday (1 = Monday) and hour."""
    timed = _timed(spark, data_dir)
    weekday = ((F.dayofweek("occurred_at") + 5) % 7 + 1).alias("weekday")
    return timed.groupBy(weekday, F.hour("occurred_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("delay_min").alias("average_delay")
    )


def delay_bucket_histogram(spark: SparkSession, data_dir: str, width: int = 5, buckets: int = 20) -> DataFrame:
    """Incidents per five-minute delay bucket, empty buckets included, with the
    cumulative share.  The twenty buckets are a fixed axis joined to the counts."""
    cleaned = incident_rows(spark, data_dir)
    counts = cleaned.groupBy((F.floor(F.col("delay_min") / width) * width).cast("int").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    axis = spark.range(0, buckets).select((F.col("id") * width).cast("int").alias("bucket_start"))
    filled = axis.join(counts, "bucket_start", "left").select(
        "bucket_start", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("incidents")
    )
    upto = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return filled.select(
        "bucket_start",
        "incidents",
        (F.sum("incidents").over(upto) / F.sum("incidents").over(everything)).alias("cumulative_share"),
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of delay minutes per route."""
    cleaned = incident_rows(spark, data_dir)
    per_p = exact_percentiles(cleaned, ["route"], "delay_min", [0.5, 0.9])
    wide = percentile_columns(per_p, ["route"], [0.5, 0.9], ["p50_delay", "p90_delay"], count="incidents")
    return wide.select("route", "incidents", "p50_delay", "p90_delay")


def route_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delay minutes per route."""
    cleaned = incident_rows(spark, data_dir)
    return approx_percentiles(cleaned, ["route"], "delay_min", [0.5, 0.9], ["p50_delay", "p90_delay"], 1000)


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per borough and school year.

    A HyperLogLog sketch with 2^16 slots (about 0.4% relative error) is built
    per task and merged after the shuffle, so memory per group is fixed
    whatever the feed size.  The sketch keeps exact lists while a group is
    small, so small groups come out exact.
    """
    cleaned = incident_rows(spark, data_dir)
    return cleaned.groupBy("borough", "school_year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.hll_sketch_estimate(F.hll_sketch_agg("route", 16)).alias("approx_routes"),
    )


def route_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: incidents that day and over the trailing 30 days."""
    return sequence.trailing_days(_timed(spark, data_dir), "route", "occurred_at", "delay_min", 30)


def route_incident_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between successive incident times of each route."""
    return sequence.incident_gaps(_timed(spark, data_dir), "route", "occurred_at")


def route_incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of each route grouped into episodes split by gaps over 2 hours."""
    eps = sequence.episodes(_timed(spark, data_dir), "route", "occurred_at", "delay_min", 120.0)
    return eps.select("route", "episode_start", "episode_end", "incidents", "average_delay")


def route_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs of incidents served by one company on each route."""
    runs = sequence.value_runs(_timed(spark, data_dir), "route", "occurred_at", "company_norm")
    return runs.select("route", "company_norm", "first_at", "last_at", "incidents")


def repeat_breakdown_buses(spark: SparkSession, data_dir: str, span_days: int = 30, threshold: int = 3) -> DataFrame:
    """Buses with ``threshold`` or more breakdowns within ``span_days`` days."""
    current = current_reports(spark, data_dir)
    bus = F.upper(F.trim("bus_no"))
    breakdowns = current.where(F.col("breakdown_or_late") == "Breakdown").select(
        bus.alias("bus_no"), parse_event_time("occurred_raw").alias("occurred_at")
    ).where(F.col("occurred_at").isNotNull() & (F.col("bus_no") != ""))
    spans = sequence.max_in_span(breakdowns, "bus_no", "occurred_at", span_days * 86400)
    return spans.where(F.col("max_in_span") >= threshold).select(
        "bus_no",
        F.col("rows").alias("breakdowns"),
        F.col("max_in_span").alias("max_30d"),
        "first_at",
        "last_at",
    )


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days when a borough's incidents far exceed its previous four weeks."""
    spikes = sequence.daily_spikes(_timed(spark, data_dir), "borough", "occurred_at", 28, 5, 3.0)
    return spikes.select("borough", "day", "incidents", "baseline_mean", "baseline_stddev")


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction`` within its stratum.

    Every stratum has the same rate, so one draw per row does.  The draw is a
    hash of the row's values, its number among equal rows and the seed: the
    same rows are kept however the input is stored or split.
    """
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(1)))
    uniform = F.pmod(F.xxhash64(*df.columns, "_copy", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return df.withColumn("_copy", copy).where(uniform < fraction).drop("_copy")


def stratified_sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible ten-percent sample of cleaned incidents per borough."""
    cleaned = incident_rows(spark, data_dir).select("report_id", "borough", "delay_min")
    return stratified_sample(cleaned, "borough", 0.1, 42)


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company spellings grouped by shared normalised name or shared code."""
    return alias_groups(load_table(spark, data_dir, "delay_reports"))


def alias_groups(reports: DataFrame) -> DataFrame:
    """The distinct ``company`` texts of ``reports``, grouped."""
    ensure_checkpoint_dir(reports.sparkSession)
    raw = reports.where(F.col("company").isNotNull())
    names = materialize(
        raw.groupBy("company").agg(F.count(F.lit(1)).alias("rows")).select(
            "company", normalize_company("company").alias("company_norm"), company_code("company").alias("code"), "rows"
        )
    )
    keys = names.select(
        "company",
        F.explode(
            F.array(
                F.when(F.col("company_norm") != "", F.concat(F.lit("n:"), "company_norm")),
                F.when(F.col("code").isNotNull(), F.concat(F.lit("c:"), "code")),
            )
        ).alias("key"),
    )
    components = key_components(keys, "company", "key")
    sized = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        names.join(components, "company")
        .join(sized, "component")
        .select("company", "company_norm", "code", F.col("component").alias("group_id"), "group_size", "rows")
    )


def report_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing delay per school year: median, 95th percentile, late share.

    Latencies are bucketed by whole minute to locate each percentile, so the
    exact answer needs one pass over a school year's rows plus the rows of
    one minute.
    """
    current = current_reports(spark, data_dir)
    occurred = parse_event_time("occurred_raw")
    latency = (F.unix_micros("created_at") - F.unix_micros(occurred)) / F.lit(60_000_000.0)
    rows = materialize(current.select("school_year", latency.alias("latency")).where(F.col("latency").isNotNull()))
    per_p = exact_percentiles(rows, ["school_year"], "latency", [0.5, 0.95], bucket_width=1.0)
    wide = percentile_columns(per_p, ["school_year"], [0.5, 0.95], ["p50_latency", "p95_latency"])
    stats = rows.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.count_if(F.col("latency") > 1440) / F.count(F.lit(1))).alias("late_share"),
        F.count_if(F.col("latency") < 0).alias("negative_reports"),
    )
    joined = stats.join(wide, stats["school_year"].eqNullSafe(wide["school_year"]), "left")
    return joined.select(
        stats["school_year"], "reports", "p50_latency", "p95_latency", "late_share", "negative_reports"
    )


def delay_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of delay text (digit runs as ``9``) and how many rows parse."""
    raw = load_table(spark, data_dir, "delay_reports")
    per_text = raw.groupBy("delay_raw").agg(F.count(F.lit(1)).alias("_n"))
    shaped = per_text.select(
        F.regexp_replace(F.lower("delay_raw"), "[0-9]+", "9").alias("pattern"),
        "delay_raw",
        "_n",
        first_two_digits_minutes("delay_raw").isNotNull().alias("_parsed"),
    )
    return shaped.groupBy("pattern").agg(
        F.sum("_n").alias("rows"),
        F.count("delay_raw").alias("distinct_texts"),
        F.sum(F.when(F.col("_parsed"), F.col("_n")).otherwise(0)).alias("parsed_rows"),
    )


def route_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes seen under more than one borough, with the dominant borough."""
    cleaned = incident_rows(spark, data_dir)
    per_pair = cleaned.groupBy("route", F.lower(F.trim("borough")).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("route")
    ranked = per_pair.select(
        "route",
        "b",
        "n",
        F.count(F.lit(1)).over(w).alias("boroughs"),
        F.sum("n").over(w).alias("incidents"),
        F.row_number().over(w.orderBy(F.desc("n"), F.asc("b"))).alias("_r"),
    )
    return ranked.where((F.col("_r") == 1) & (F.col("boroughs") >= 2)).select(
        "route",
        "boroughs",
        F.col("b").alias("top_borough"),
        (F.col("n") / F.col("incidents")).alias("top_share"),
        "incidents",
    )


def delay_minutes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delay text read as real minutes, with its row count."""
    raw = load_table(spark, data_dir, "delay_reports")
    counted = raw.groupBy("delay_raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("delay_raw", delay_minutes_by_unit("delay_raw").alias("minutes"), "rows")


def _breakdown_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdown reports among current reports, with bus identity (trimmed,
    upper-cased, non-empty) and a parsed incident time."""
    current = current_reports(spark, data_dir)
    bus = F.upper(F.trim("bus_no"))
    return current.where(F.col("breakdown_or_late") == "Breakdown").select(
        bus.alias("bus_no"), parse_event_time("occurred_raw").alias("occurred_at")
    ).where(F.col("occurred_at").isNotNull() & (F.col("bus_no") != ""))


def bus_breakdown_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus with two or more breakdown times: breakdowns, and the mean and
    shortest gap in days between successive distinct breakdown times."""
    gaps = sequence.incident_gaps(_breakdown_times(spark, data_dir), "bus_no", "occurred_at")
    per_bus = gaps.groupBy("bus_no").agg(
        F.sum("incidents").alias("breakdowns"),
        F.count("gap_minutes").alias("_gaps"),
        (F.avg("gap_minutes") / 1440.0).alias("mean_gap_days"),
        (F.min("gap_minutes") / 1440.0).alias("min_gap_days"),
        F.max("occurred_at").alias("last_at"),
    )
    return per_bus.where(F.col("_gaps") > 0).drop("_gaps")


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: the least-squares slope of delay minutes against incident
    month, in minutes per year, and its standard error.

    The line comes from one aggregate of sums per route (months counted from
    January 2000, so the sums stay small).  The residual sum of squares is
    then summed over the rows against each route's line, rather than derived
    from the sums, so a perfect fit has a standard error of exactly zero;
    the per-route table is checkpointed and joined back.  The slope is NULL
    when all of a route's incidents fall in one month, and its standard error
    also needs three or more incidents.
    """
    timed = _timed(spark, data_dir)
    x = (F.year("occurred_at") - 2000) * 12 + F.month("occurred_at") - 1
    points = timed.select("route", x.cast("double").alias("x"), F.col("delay_min").alias("y"))
    per_route = points.groupBy("route").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.min("x").alias("_first"),
        F.max("x").alias("_last"),
    )
    n = F.col("incidents")
    denominator = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator > 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator)
    lines = materialize(
        per_route.withColumn("_b", slope).withColumn("_a", (F.col("sy") - F.col("_b") * F.col("sx")) / n)
    )
    residual = F.col("y") - F.col("_a") - F.col("_b") * F.col("x")
    sse = (
        points.join(lines.where((n > 2) & F.col("_b").isNotNull()).select("route", "_a", "_b"), "route")
        .groupBy("route")
        .agg(F.sum(residual * residual).alias("_sse"))
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    return lines.join(sse, "route", "left").select(
        "route",
        "incidents",
        (F.col("_b") * 12.0).alias("slope_per_year"),
        (F.sqrt(F.col("_sse") / (n - 2) / sxx_c) * 12.0).alias("slope_std_error"),
        (F.col("sy") / n).alias("average_delay"),
        F.make_date((F.col("_first") / 12).cast("int") + 2000, (F.col("_first") % 12).cast("int") + 1, F.lit(1)).alias(
            "first_month"
        ),
        F.make_date((F.col("_last") / 12).cast("int") + 2000, (F.col("_last") % 12).cast("int") + 1, F.lit(1)).alias(
            "last_month"
        ),
    )


def company_route_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, school year and normalised company: incidents, distinct
    routes with incidents, and the company's share of the borough's distinct
    routes that school year (a route served by two companies counts for
    both).  Distinct routes come from (borough, year, company, route) and
    (borough, year, route) groupings, never from gathered route lists."""
    cleaned = incident_rows(spark, data_dir)
    pairs = cleaned.groupBy("borough", "school_year", "company_norm", "route").agg(F.count(F.lit(1)).alias("_n"))
    per_company = pairs.groupBy("borough", "school_year", "company_norm").agg(
        F.sum("_n").alias("incidents"), F.count(F.lit(1)).alias("routes")
    )
    per_year = cleaned.groupBy("borough", "school_year").agg(F.count_distinct("route").alias("_all_routes"))
    joined = per_company.join(per_year, ["borough", "school_year"])
    return joined.select(
        "borough",
        "school_year",
        "company_norm",
        F.col("incidents").cast("bigint"),
        "routes",
        (F.col("routes") / F.col("_all_routes")).alias("route_share"),
    )

def reason_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delay reason, the least-squares drift of its delay in minutes per
    school year.

    The line through all incidents is the line through the yearly means, each
    weighted by its incidents, so one aggregate gives it."""
    rows = incident_rows(spark, data_dir).withColumn("_year", first_school_year("school_year")).where("_year IS NOT NULL")
    trend = rows.groupBy("reason").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("_year").alias("school_years"),
        F.avg("delay_min").alias("average_delay"),
        F.regr_slope("delay_min", "_year").alias("delay_drift"),
    )
    return trend.withColumn("delay_drift", F.when(F.col("school_years") > 1, F.col("delay_drift")))


def simultaneous_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and day, the most buses delayed at one time.

    Each current report adds one bus when it starts (or at midnight, if it
    lasts from the day before) and takes it away when it ends.  Changes are
    summed per moment first, so a day of a busy borough holds at most one row
    per second."""
    incidents = prepare_incidents(current_reports(spark, data_dir)).where("occurred_at IS NOT NULL AND delay_min > 0")
    span = incidents.select(
        F.upper(F.trim("borough")).alias("borough"),
        F.col("occurred_at").alias("start"),
        F.timestamp_seconds(F.unix_timestamp("occurred_at") + F.col("delay_min") * 60).alias("end"),
    )
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 SECOND"))
    days = span.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day)))
    begins = F.to_date("start") == F.col("day")
    changes = days.select(
        "borough",
        "day",
        F.inline(
            F.array(
                F.struct(F.greatest("start", F.col("day").cast("timestamp")).alias("at"), F.lit(1).alias("change"), begins.cast("int").alias("starts")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
            )
        ),
    )
    moments = changes.groupBy("borough", "day", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    so_far = Window.partitionBy("borough", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = moments.withColumn("buses", F.sum("change").over(so_far)).where(F.col("starts") > 0)
    return under_way.groupBy("borough", "day").agg(
        F.sum("starts").alias("incidents"),
        F.max("buses").alias("most_at_once"),
        F.min_by("at", F.struct(-F.col("buses"), F.col("at"))).alias("reached_at"),
    )


# DuckDB statements of what the jobs above return (see plans.cleaning).

_TIMED_SQL = f"SELECT * FROM ({CLEANED_SQL}) AS cleaned WHERE occurred_at IS NOT NULL"

COMPANY_DELAY_PROFILE_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT company_norm, count(*) AS incidents, avg(delay_min) AS average_delay, sum(students) AS students_total,
       count(DISTINCT route) AS routes, count(*) / (SELECT count(*) FROM c) AS share_of_incidents
FROM c GROUP BY company_norm
"""

BOROUGH_MONTH_ROLLUP_SQL = f"""
WITH t AS (SELECT borough, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
                  delay_min FROM ({_TIMED_SQL}) AS timed)
SELECT 'month' AS level, borough, year, month, count(*) AS incidents, avg(delay_min) AS average_delay FROM t GROUP BY borough, year, month
UNION ALL SELECT 'year', borough, year, NULL, count(*), avg(delay_min) FROM t GROUP BY borough, year
UNION ALL SELECT 'borough', borough, NULL, NULL, count(*), avg(delay_min) FROM t GROUP BY borough
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), avg(delay_min) FROM t
"""

REASON_SHARE_BY_SCHOOL_YEAR_SQL = f"""
SELECT school_year, reason, count(*) AS incidents, avg(delay_min) AS average_delay,
       count(*) / sum(count(*)) OVER (PARTITION BY school_year) AS share
FROM ({CLEANED_SQL}) AS cleaned GROUP BY school_year, reason
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow(occurred_at) AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour,
       count(*) AS incidents, avg(delay_min) AS average_delay
FROM ({_TIMED_SQL}) AS timed GROUP BY 1, 2
"""

DELAY_BUCKET_HISTOGRAM_SQL = f"""
WITH c AS (SELECT delay_min FROM ({CLEANED_SQL}) AS cleaned),
axis AS (SELECT CAST(range * 5 AS INTEGER) AS bucket_start FROM range(0, 20)),
counts AS (SELECT bucket_start, count(c.delay_min) AS incidents FROM axis
           LEFT JOIN c ON c.delay_min >= bucket_start AND c.delay_min < bucket_start + 5 GROUP BY bucket_start)
SELECT bucket_start, incidents,
       sum(incidents) OVER (ORDER BY bucket_start) / (SELECT count(*) FROM c) AS cumulative_share
FROM counts
"""

# The smallest value whose rank reaches ceil(p * n).
ROUTE_DELAY_PERCENTILES_SQL = f"""
WITH r AS (SELECT route, delay_min, row_number() OVER (PARTITION BY route ORDER BY delay_min) AS rn,
                  count(*) OVER (PARTITION BY route) AS n
           FROM ({CLEANED_SQL}) AS cleaned)
SELECT route, max(n) AS incidents,
       min(delay_min) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_delay,
       min(delay_min) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_delay
FROM r GROUP BY route
"""

ROUTE_ROLLING_30D_SQL = f"""
WITH d AS (SELECT route, CAST(occurred_at AS DATE) AS day, count(*) AS incidents_day, sum(delay_min) AS s
           FROM ({_TIMED_SQL}) AS timed GROUP BY 1, 2)
SELECT route, day, incidents_day,
       sum(incidents_day) OVER w AS incidents_30d,
       sum(s) OVER w / sum(incidents_day) OVER w AS average_delay_30d
FROM d
WINDOW w AS (PARTITION BY route ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

ROUTE_INCIDENT_GAPS_SQL = f"""
WITH t AS (SELECT route, occurred_at, count(*) AS incidents FROM ({_TIMED_SQL}) AS timed GROUP BY 1, 2)
SELECT route, occurred_at, incidents,
       (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER (PARTITION BY route ORDER BY occurred_at))) / 60000000.0 AS gap_minutes
FROM t
"""

ROUTE_INCIDENT_EPISODES_SQL = f"""
WITH t AS (SELECT route, occurred_at, delay_min,
                  lag(occurred_at) OVER (PARTITION BY route ORDER BY occurred_at) AS prev
           FROM ({_TIMED_SQL}) AS timed),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(occurred_at) - epoch_us(prev) > CAST(7200000000 AS BIGINT) THEN 1 ELSE 0 END AS starts FROM t),
e AS (SELECT *, sum(starts) OVER (PARTITION BY route ORDER BY occurred_at ROWS UNBOUNDED PRECEDING) AS episode FROM f)
SELECT route, min(occurred_at) AS episode_start, max(occurred_at) AS episode_end, count(*) AS incidents,
       avg(delay_min) AS average_delay
FROM e GROUP BY route, episode
"""

ROUTE_COMPANY_HISTORY_SQL = f"""
WITH t AS (SELECT route, occurred_at, company_norm,
                  lag(company_norm) OVER (PARTITION BY route ORDER BY occurred_at, company_norm) AS prev,
                  row_number() OVER (PARTITION BY route ORDER BY occurred_at, company_norm) AS rn
           FROM ({_TIMED_SQL}) AS timed),
f AS (SELECT *, CASE WHEN rn = 1 OR prev IS DISTINCT FROM company_norm THEN 1 ELSE 0 END AS starts FROM t),
r AS (SELECT *, sum(starts) OVER (PARTITION BY route ORDER BY occurred_at, company_norm ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT route, min(company_norm) AS company_norm, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(*) AS incidents
FROM r GROUP BY route, run
"""

REPEAT_BREAKDOWN_BUSES_SQL = rf"""
WITH b AS (
  SELECT upper(trim(bus_no)) AS bus_no,
         CASE WHEN regexp_full_match(occurred_raw, '\d{{2}}/\d{{2}}/\d{{4}} (0[1-9]|1[0-2]):\d{{2}}:\d{{2}} [AaPp][Mm]')
              THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
  FROM ({CURRENT_REPORTS_SQL}) AS cur WHERE breakdown_or_late = 'Breakdown'
),
k AS (SELECT * FROM b WHERE occurred_at IS NOT NULL AND bus_no <> ''),
w AS (SELECT bus_no, occurred_at,
             count(*) OVER (PARTITION BY bus_no ORDER BY epoch(occurred_at) RANGE BETWEEN CURRENT ROW AND 2591999 FOLLOWING) AS in_span
      FROM k)
SELECT bus_no, count(*) AS breakdowns, max(in_span) AS max_30d, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM w GROUP BY bus_no HAVING max(in_span) >= 3
"""

DAILY_COUNT_ANOMALIES_SQL = f"""
WITH d AS (SELECT borough, CAST(occurred_at AS DATE) AS day, count(*) AS c FROM ({_TIMED_SQL}) AS timed GROUP BY 1, 2),
span AS (SELECT borough, min(day) AS lo, max(day) AS hi FROM d GROUP BY borough),
cal AS (SELECT borough, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
series AS (SELECT cal.borough, cal.day, coalesce(d.c, 0) AS c FROM cal LEFT JOIN d USING (borough, day)),
judged AS (
  SELECT borough, day, c,
         count(*) OVER w AS n, avg(c) OVER w AS baseline_mean, stddev_samp(c) OVER w AS baseline_stddev
  FROM series
  WINDOW w AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT borough, day, c AS incidents, baseline_mean, baseline_stddev FROM judged
WHERE n = 28 AND c >= 5 AND c > baseline_mean + 3 * baseline_stddev
"""

REPORT_LATENCY_STATS_SQL = rf"""
WITH l AS (
  SELECT school_year,
         (epoch_us(created_at) - epoch_us(
            CASE WHEN regexp_full_match(occurred_raw, '\d{{2}}/\d{{2}}/\d{{4}} (0[1-9]|1[0-2]):\d{{2}}:\d{{2}} [AaPp][Mm]')
                 THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END)) / 60000000.0 AS latency
  FROM ({CURRENT_REPORTS_SQL}) AS cur
),
r AS (SELECT *, row_number() OVER (PARTITION BY school_year ORDER BY latency) AS rn,
             count(*) OVER (PARTITION BY school_year) AS n
      FROM l WHERE latency IS NOT NULL)
SELECT school_year, count(*) AS reports,
       min(latency) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_latency,
       min(latency) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_latency,
       count(*) FILTER (WHERE latency > 1440) / count(*) AS late_share,
       count(*) FILTER (WHERE latency < 0) AS negative_reports
FROM r GROUP BY school_year
"""

DELAY_TEXT_PATTERNS_SQL = """
SELECT regexp_replace(lower(delay_raw), '[0-9]+', '9', 'g') AS pattern, count(*) AS rows,
       count(DISTINCT delay_raw) AS distinct_texts,
       count(*) FILTER (WHERE TRY_CAST(substr(regexp_replace(delay_raw, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) IS NOT NULL) AS parsed_rows
FROM delay_reports GROUP BY 1
"""

ROUTE_BOROUGH_CONFLICTS_SQL = f"""
WITH p AS (SELECT route, lower(trim(borough)) AS b, count(*) AS n FROM ({CLEANED_SQL}) AS cleaned GROUP BY 1, 2),
r AS (SELECT *, count(*) OVER (PARTITION BY route) AS boroughs, sum(n) OVER (PARTITION BY route) AS incidents,
             row_number() OVER (PARTITION BY route ORDER BY n DESC, b) AS rk FROM p)
SELECT route, boroughs, b AS top_borough, n / incidents AS top_share, CAST(incidents AS BIGINT) AS incidents
FROM r WHERE rk = 1 AND boroughs >= 2
"""

BUS_BREAKDOWN_INTERVALS_SQL = rf"""
WITH b AS (
  SELECT upper(trim(bus_no)) AS bus_no,
         CASE WHEN regexp_full_match(occurred_raw, '\d{{2}}/\d{{2}}/\d{{4}} (0[1-9]|1[0-2]):\d{{2}}:\d{{2}} [AaPp][Mm]')
              THEN try_strptime(occurred_raw, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
  FROM ({CURRENT_REPORTS_SQL}) AS cur WHERE breakdown_or_late = 'Breakdown'
),
t AS (SELECT bus_no, occurred_at, count(*) AS n FROM b WHERE occurred_at IS NOT NULL AND bus_no <> '' GROUP BY 1, 2),
g AS (SELECT *, (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER (PARTITION BY bus_no ORDER BY occurred_at))) / 60000000.0 AS gap
      FROM t)
SELECT bus_no, sum(n) AS breakdowns, avg(gap) / 1440.0 AS mean_gap_days, min(gap) / 1440.0 AS min_gap_days,
       max(occurred_at) AS last_at
FROM g GROUP BY bus_no HAVING count(gap) > 0
"""

ROUTE_DELAY_TREND_SQL = f"""
WITH t AS (SELECT route, CAST((year(occurred_at) - 2000) * 12 + month(occurred_at) - 1 AS DOUBLE) AS x, delay_min AS y
           FROM ({_TIMED_SQL}) AS timed),
s AS (SELECT route, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx,
             min(x) AS lo, max(x) AS hi FROM t GROUP BY route),
f AS (SELECT route, x, y, count(*) OVER (PARTITION BY route) AS n,
             regr_slope(y, x) OVER (PARTITION BY route) AS b,
             regr_intercept(y, x) OVER (PARTITION BY route) AS a,
             var_pop(x) OVER (PARTITION BY route) * count(*) OVER (PARTITION BY route) AS sxx_c
      FROM t),
e AS (SELECT route, sqrt(sum((y - a - b * x) * (y - a - b * x)) / (max(n) - 2) / max(sxx_c)) * 12.0 AS se
      FROM f WHERE n > 2 AND sxx_c > 0 GROUP BY route)
SELECT route, n AS incidents,
       CASE WHEN n * sxx - sx * sx > 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) * 12.0 END AS slope_per_year,
       e.se AS slope_std_error,
       sy / n AS average_delay,
       make_date(CAST(floor(lo / 12) AS INTEGER) + 2000, CAST(lo % 12 AS INTEGER) + 1, 1) AS first_month,
       make_date(CAST(floor(hi / 12) AS INTEGER) + 2000, CAST(hi % 12 AS INTEGER) + 1, 1) AS last_month
FROM s LEFT JOIN e USING (route)
"""

COMPANY_ROUTE_SHARE_BY_YEAR_SQL = f"""
WITH c AS ({CLEANED_SQL})
SELECT c.borough, c.school_year, c.company_norm, count(*) AS incidents, count(DISTINCT c.route) AS routes,
       count(DISTINCT c.route) / max(y.all_routes) AS route_share
FROM c JOIN (SELECT borough, school_year, count(DISTINCT route) AS all_routes FROM c GROUP BY 1, 2) y
  ON c.borough = y.borough AND c.school_year = y.school_year
GROUP BY c.borough, c.school_year, c.company_norm
"""

# The line through the yearly means, weighted by their incidents.
REASON_DELAY_TREND_SQL = f"""
WITH yearly AS (
  SELECT reason, CAST(left(trim(school_year), 4) AS INTEGER) AS y, count(*) AS n, avg(delay_min) AS m
  FROM ({CLEANED_SQL}) AS cleaned WHERE regexp_full_match(school_year, ' *[0-9]{{4}}-[0-9]{{4}} *') GROUP BY ALL
),
centred AS (
  SELECT *, y - sum(n * y) OVER w / sum(n) OVER w AS dy, m - sum(n * m) OVER w / sum(n) OVER w AS dm
  FROM yearly WINDOW w AS (PARTITION BY reason)
)
SELECT reason, CAST(sum(n) AS BIGINT) AS incidents, count(*) AS school_years, sum(n * m) / sum(n) AS average_delay,
       CASE WHEN count(*) > 1 THEN sum(n * dy * dm) / sum(n * dy * dy) END AS delay_drift
FROM centred GROUP BY reason
"""

# Buses under way at each moment when an incident starts.
SIMULTANEOUS_DELAYS_SQL = f"""
WITH incidents AS (
  SELECT upper(trim(borough)) AS borough, occurred_at AS s, occurred_at + to_seconds(60 * delay_min) AS e
  FROM (WITH delay_reports AS ({CURRENT_REPORTS_SQL}) {PREPARED_SQL}) AS p
  WHERE occurred_at IS NOT NULL AND delay_min > 0
),
starts AS (SELECT borough, s, count(*) AS n FROM incidents GROUP BY ALL),
moments AS (
  SELECT m.borough, m.s, m.n, count(*) AS buses
  FROM starts m JOIN incidents i ON i.borough = m.borough AND i.s <= m.s AND i.e > m.s GROUP BY ALL
)
SELECT borough, CAST(s AS DATE) AS day, CAST(sum(n) AS BIGINT) AS incidents, max(buses) AS most_at_once,
       arg_min(s, (-buses, s)) AS reached_at
FROM moments GROUP BY ALL
"""
