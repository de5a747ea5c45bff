"""Export files from a folder to the cleaned table, and scoring of new reports."""

from __future__ import annotations

import os

from delayscope.plans.cleaning import clean_export_files, cleaned_reports
from delayscope.plans.model import predict_delays, store_delay_model
from delayscope.sources.feed import FEED_HEADER
from tests.conftest import data_dir


def line(number, delay="15 min", students="4", late=None):
    """A made-up export line."""
    fields = [number, "AM Run", "12", "Q1", "Flat Tire", '"11111,22222"', "03/04/2021 07:05:00 AM", "", "Bronx", '"ACME ""A"", INC. (B1)"', delay]
    return ",".join([*map(str, fields), students, "Yes", "No", "2020-2021", *([late] if late else [])])


def test_files_are_read_under_their_own_header(spark, work_dir):
    os.makedirs(f"{work_dir}/in/older")
    swapped = [FEED_HEADER[1], FEED_HEADER[0], *FEED_HEADER[2:15]]
    first = [",".join(FEED_HEADER), line(1, late="Breakdown"), line(1, late="Breakdown"), line(2), "", line(3, students="n/a", late="x")]
    number, kind, rest = line(4, "1 hour").split(",", 2)
    second = [",".join(swapped), ",".join([kind, number, rest]), ",".join([kind, number, rest, "one more"])]
    for name, lines in (("in/a.csv", first), ("in/older/b.csv", second), ("in/empty.csv", [])):
        with open(f"{work_dir}/{name}", "w") as f:
            f.write("\n".join(lines))
    cleaned = clean_export_files(spark, f"{work_dir}/in", f"{work_dir}/out")
    rows = sorted((r.report_id, r.delay_min, r.students, r.company_norm, str(r.occurred_at)) for r in cleaned.collect())
    kept = [(1, 15.0), (1, 15.0), (4, 1.0)]
    assert rows == [(n, d, 4.0, "acme a, inc.", "2021-03-04 07:05:00") for n, d in kept]
    assert {"cleaned", "missing_audit", "category_codes"} <= set(os.listdir(f"{work_dir}/out"))


def test_stored_model_scores_new_reports(spark, work_dir):
    cleaned = cleaned_reports(spark, data_dir("sf0.001"))
    store_delay_model(cleaned, work_dir)
    known = cleaned.first()
    made_up = [
        (1, known.borough, known.reason, "03/04/2021 07:05:00 AM", 4, None),
        (2, known.borough, known.reason, "03/04/2020 07:15:00 AM", 4, "20 min"),
        (3, "nowhere", known.reason, "03/04/2021 07:05:00 AM", 4, "20 min"),
        (4, known.borough, known.reason, "TBD", 4, "20 min"),
        (5, known.borough, known.reason, "03/04/2021 07:05:00 AM", None, "20 min"),
    ]
    reports = spark.createDataFrame(made_up, "report_id bigint, borough string, reason string, occurred_raw string, students int, delay_raw string")
    scored = {r.report_id: r for r in predict_delays(spark, reports, work_dir).collect()}
    assert set(scored) == {1, 2}
    assert scored[1].prediction == scored[2].prediction and 0 <= scored[1].prediction <= 99
    assert (scored[1].delay_min, scored[2].delay_min) == (None, 20.0)
