"""Report histories against a replay of every event, one report at a time."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby

import pytest

from delayscope.plans.history import CORRECTED_FIELDS, report_states
from delayscope.plans.versions import merge_report_updates
from tests.conftest import data_dir

START = datetime(2021, 1, 1)


def replay(versions, corrections):
    """The states of all reports, from events taken strictly one by one."""
    events = [(v["report_id"], v["updated_at"], 0, 0, v) for v in {(v["report_id"], v["updated_at"]): v for v in versions}.values()]
    events += [(c["report_id"], c["updated_at"], 1, c["update_id"], c) for c in corrections]
    states = []
    for _, group in groupby(sorted(events, key=lambda e: e[:4]), key=lambda e: e[0]):
        current = None
        previous = None
        for _, at, kind, _, row in group:
            if kind and (current is None or at <= current["updated_at"]):
                continue
            if previous is not None:
                previous["valid_to"] = at
            if kind and row["action"] == "delete":
                current = previous = None
                continue
            filled = {f: row[f] for f in CORRECTED_FIELDS if row[f] is not None}
            current = {**current, **filled, "updated_at": at} if kind else dict(row)
            previous = {**current, "valid_to": None}
            states.append(previous)
    return sorted(map(repr, (sorted(s.items()) for s in states)))


def found(states):
    return sorted(repr(sorted(r.asDict().items())) for r in states.collect())


def test_made_up_events(spark):
    # Made up for the test: a revision after a delete, ties in time, copies and
    # corrections before, at and after their report's version.
    reports = [(1, 0, "5 min", 3, "Flat Tire"), (1, 0, "5 min", 3, "Flat Tire"), (1, 5, None, None, "Other"), (2, 2, "9 min", 1, None)]
    changes = [
        (1, 1, 0, "update", "6 min", None, None), (2, 1, 1, "update", None, 4, None), (3, 1, 1, "delete", None, None, None),
        (4, 1, 3, "delete", None, None, None), (5, 1, 4, "update", "7 min", None, None), (6, 1, 6, "update", None, None, None),
        (7, 2, 1, "delete", None, None, None), (8, 2, 3, "update", None, None, "Accident"), (9, 3, 3, "update", "1 min", 1, "Other"),
    ]
    reports = [(r, START + timedelta(hours=h), *rest) for r, h, *rest in reports]
    changes = [(u, r, START + timedelta(hours=h), *rest) for u, r, h, *rest in changes]
    fields = "delay_raw string, students int, reason string"
    versions = spark.createDataFrame(reports, f"report_id bigint, updated_at timestamp, {fields}")
    corrections = spark.createDataFrame(changes, f"update_id bigint, report_id bigint, updated_at timestamp, action string, {fields}")
    expected = replay([r.asDict() for r in versions.collect()], [r.asDict() for r in corrections.collect()])
    assert len(expected) == 6
    assert found(report_states(versions, corrections)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, scale):
    versions, corrections = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("delay_reports", "report_updates"))
    states = report_states(versions, corrections)
    assert found(states) == replay([r.asDict() for r in versions.collect()], [r.asDict() for r in corrections.collect()])
    now = states.where("valid_to IS NULL").drop("valid_to")
    merged = merge_report_updates(spark, data_dir(scale))
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()
