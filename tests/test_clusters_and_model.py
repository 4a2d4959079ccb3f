"""Person clusters against union-find, and the salary model against the plain median."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rowsmith import schemas
from rowsmith.operators import cleaning as C
from rowsmith.operators import clusters
from rowsmith.operators.clusters import connected_components, person_clusters
from rowsmith.operators.model import evaluate_salary_model, salary_imputation_model
from rowsmith.plans import jobs
from rowsmith.workdir import materialize
from test_cleaning import staged


def union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_person_clusters_link_transitively(spark):
    # Made-up people: E3 shares a person with E1 (case and spaces differ), E5 with E3 on another row.
    rows = [
        {"employee_id": "E3", "full_name": " ana LEE", "hire_date": "2016-04-08"},
        {"employee_id": "E1", "full_name": "Ana Lee", "hire_date": "4/8/2016"},
        {"employee_id": "E3", "full_name": "Bo Chan", "hire_date": "1/2/2020"},
        {"employee_id": "E5", "full_name": "bo chan", "hire_date": "01/02/2020"},
        {"employee_id": "E2", "full_name": "Unknown", "hire_date": "1/2/2020"},
        {"employee_id": "E4", "full_name": None, "hire_date": "4/8/2016"},
        {"employee_id": "E6", "full_name": "Ana Lee", "hire_date": None},
        {"employee_id": None, "full_name": "Ana Lee", "hire_date": "4/8/2016"},
    ]
    got = {r["employee_id"]: r["cluster_id"] for r in person_clusters(staged(spark, rows)).collect()}
    assert got == {"E1": "E1", "E3": "E1", "E5": "E1", "E2": "E2", "E4": "E4", "E6": "E6"}


def test_connected_components_on_a_long_chain_and_random_graph(spark):
    rng = random.Random(7)
    ids = [f"N{i:04d}" for i in range(300)]
    links = [(ids[i], ids[i + 1]) for i in range(0, 120)]
    links += [(rng.choice(ids[150:]), rng.choice(ids[150:])) for _ in range(90)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == union_find(ids, links)


def test_person_clusters_do_not_depend_on_row_order(spark, sf0001):
    rows = jobs.staged(spark, sf0001)
    a = person_clusters(rows.orderBy(F.rand(1))).collect()
    b = person_clusters(rows.orderBy(F.rand(2)).repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_salary_model_beats_the_median_on_the_holdout(spark, sf001):
    rows = C.extract_digits(jobs.staged(spark, sf001).select(*schemas.POSITION_COLUMNS, *schemas.RECORD_COLUMNS))
    score = evaluate_salary_model(rows).collect()[0]
    assert score["holdout_rows"] > 0
    assert score["model_mae"] <= score["median_mae"]
    predicted = salary_imputation_model(rows)
    assert predicted.count() == rows.where(F.col("annual_salary").isNull()).count()
    assert predicted.where(F.col("predicted_salary").isNull()).count() == 0


def test_a_long_chain_is_one_component_within_few_rounds(spark, monkeypatch):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    links = list(zip(ids, ids[1:]))
    written = []
    monkeypatch.setattr(clusters, "materialize", lambda df: written.append(1) or materialize(df))
    found = clusters.connected_components(
        spark.createDataFrame([(i,) for i in ids], "id int"),
        spark.createDataFrame(links + [(b, a) for a, b in links], "src int, dst int")).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}
    assert len(written) <= 30
