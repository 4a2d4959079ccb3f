"""The end-to-end refresh: same outputs as the steps run one by one, and the same after a rerun."""

from __future__ import annotations

import os

from helpers import bag
from rowsmith.plans import jobs
from rowsmith.operators.features import employee_features
from rowsmith.operators.reports import department_stats, monthly_hires
from rowsmith.plans.employees import clean_employees
from rowsmith.plans.refresh import refresh_reports
from rowsmith.sources.export_lines import parse_export_files


def test_refresh_matches_steps_and_reruns_the_same(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "export_lines.parquet"))
    out = str(tmp_path / "refresh")
    first = bag(refresh_reports(lines, out, "2026-12-31").collect())
    features = employee_features(clean_employees(parse_export_files(lines)), "2026-12-31")
    assert first == bag(department_stats(features).collect())
    written_hires = [tuple(r) for r in spark.read.parquet(os.path.join(out, "monthly_hires")).collect()]
    assert written_hires == [tuple(r) for r in monthly_hires(features).collect()]
    employees_before = bag(spark.read.parquet(os.path.join(out, "employees")).collect())
    second = bag(refresh_reports(lines, out, "2026-12-31").collect())
    assert second == first
    assert bag(spark.read.parquet(os.path.join(out, "employees")).collect()) == employees_before
    records = spark.read.parquet(os.path.join(out, "records"))
    assert records.where("outcome = 'quarantine'").count() > 0


def test_progress_of_a_uri_folder_is_found_from_any_working_folder(spark, tmp_path, monkeypatch):
    here = jobs._stream_dirs(spark, "job", "s3://hr/data")
    monkeypatch.chdir(tmp_path)
    assert jobs._stream_dirs(spark, "job", "s3://hr/data") == here
