"""Applicants, predictions and merged histories against plain versions of the same rules."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from citaflow.jobs.services import completion_model_choice_job, completion_prediction_job, stored_completion_model
from citaflow.plans import services as sv
from citaflow.plans.completion import choose_completion_model
from citaflow.sources.tables import read_table
from citaflow.streaming.incremental import CHANGE_COLUMNS, merge_account_changes
from citaflow.streaming.merged import MergedTable
from tests.helpers import scale_dir

CUTOFF = datetime(2024, 1, 1)


def test_applicants_chain_over_numbers_and_addresses(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame(
        [(1, "a@x.test"), (2, " A@X.test "), (3, "c@x.test"), (4, None), (5, ""), (6, ""), (7, "old@x.test")], "id long, email string"
    )
    identities = spark.createDataFrame(
        [(2, "1-2345-6789"), (3, "123456789"), (4, "000000000"), (5, "000000000"), (99, "5"), (6, "5"), (6, "5")],
        "id long, national_id string",
    )
    changes = spark.createDataFrame([(4, "OLD@x.test"), (4, "OLD@x.test"), (98, "c@x.test"), (5, None)], "id long, email string")
    found = {tuple(row) for row in sv.applicant_dimension(users, identities, changes).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (7, 4, 2), (5, 5, 1), (6, 6, 1)}


def test_predictions_beat_the_average_on_later_requests(spark):
    data_dir = scale_dir("sf0.01")
    found = completion_prediction_job(spark, data_dir).collect()
    known = read_table(spark, data_dir, "service_requests").dropDuplicates(["request_id"]).toPandas()
    assert len(found) == (known["requested_at"] >= CUTOFF).sum()
    assert all(0 <= row["probability"] <= 1 for row in found)
    past = known[(known["closed_at"] < CUTOFF) & known["is_completed"].notna()]
    share = (past["is_completed"] == 1).mean()
    judged = [(row["probability"], float(row["is_completed"] == 1)) for row in found if row["is_completed"] is not None]
    ours = sum((chance - done) ** 2 for chance, done in judged)
    assert ours <= 0.95 * sum((share - done) ** 2 for _, done in judged)


def test_chosen_model_is_stored_and_predicts_the_same(spark):
    data_dir = scale_dir("sf0.01")
    trials = completion_model_choice_job(spark, data_dir).collect()
    known = read_table(spark, data_dir, "service_requests").dropDuplicates(["request_id"]).toPandas()
    cutoff = datetime(2023, 7, 1)
    decided = known[known["is_completed"].notna()]
    past = decided[decided["closed_at"] < cutoff]
    coming = decided[(decided["requested_at"] >= cutoff) & (decided["closed_at"] < CUTOFF)]
    assert {(row.trained, row.tried) for row in trials} == {(len(past), len(coming))} and len(trials) >= 3
    (best,) = [row for row in trials if row.chosen]
    assert best.error == min(row.error for row in trials)
    outcomes = (coming["is_completed"] == 1).astype(float)
    assert best.error <= 0.95 * ((outcomes - (past["is_completed"] == 1).mean()) ** 2).mean()

    model = stored_completion_model(spark)
    assert str(model.setting) == best.setting
    frame = spark.createDataFrame(coming[["request_id", "is_completed"]]).select("request_id").join(
        read_table(spark, data_dir, "service_requests").dropDuplicates(["request_id"]), "request_id"
    )
    errors = [(row.probability - (row.is_completed == 1)) ** 2 for row in model.predict(frame).collect()]
    assert abs(sum(errors) / len(errors) - best.error) < 1e-9


def test_choice_without_past_requests(spark):
    requests = read_table(spark, scale_dir(), "service_requests").limit(0)
    model, trials = choose_completion_model(requests, datetime(2023, 7, 1), CUTOFF)
    assert model.share == 0.5 and [trial.chosen for trial in trials] == [True, False, False, False]


def test_predictions_without_past_requests(spark):
    requests = read_table(spark, scale_dir(), "service_requests")
    found = sv.completion_prediction(requests.where("closed_at IS NULL OR closed_at >= '2024-01-01'"), CUTOFF)
    assert {row["probability"] for row in found.collect()} == {0.5}


def test_history_is_the_same_for_late_and_repeated_changes(spark):
    draw = random.Random(7)
    changes = [
        (number, draw.randrange(6), draw.choice("IUUUD"), CUTOFF + timedelta(days=draw.randrange(12)),
         draw.choice(["a@x.test", "A@x.test", None]), draw.choice([0, 1, None]))
        for number in range(60)
    ]

    def history(batches):
        feed = ((place, spark.createDataFrame(batch, CHANGE_COLUMNS)) for place, batch in enumerate(batches))
        return sorted(merge_account_changes(spark, feed, tempfile.mkdtemp(prefix="citaflow-history-") + "/table").collect(), key=str)

    late = draw.sample(changes, len(changes))
    assert history([changes]) == history([late[:25], late[10:40], [], late[40:] + late[:5]])


def test_a_batch_leaves_other_partitions_alone(spark):
    root = tempfile.mkdtemp(prefix="citaflow-merged-") + "/table"
    table = MergedTable(spark, root, "id", "id long, value string", rows_per_partition=10)

    def files():
        return {row[0]: row[1] for row in table.partitioned_rows().select("key_part", F.input_file_name()).distinct().collect()}

    def merge(batch, rows):
        new = spark.createDataFrame(rows, "id long, value string")
        table.merge(batch, new, lambda stored: stored.join(new, "id", "left_anti").unionByName(new.where("value IS NOT NULL")))

    merge(0, [(number, "first") for number in range(70)])
    before = files()
    assert len(before) == 8
    merge(1, [(3, "second")])
    after = files()
    assert sum(before[part] != after[part] for part in before) == 1
    # Emptied partitions are replaced too, and a larger table gets more of them.
    merge(2, [(number, None) for number in range(60)])
    assert sorted(map(tuple, table.rows().collect())) == [(number, "first") for number in range(60, 70)]
    merge(3, [(number, "third") for number in range(200)])
    assert len(files()) == 32 and table.rows().count() == 200 and table.last_applied() == 3


def test_a_merge_that_stopped_midway_is_finished(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="citaflow-merged-") + "/table"
    table = MergedTable(spark, root, "id", "id long", rows_per_partition=4)
    table.merge(0, spark.range(20), lambda stored: stored.unionByName(spark.range(20)))
    with monkeypatch.context() as patched:
        patched.setattr(MergedTable, "_replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(1, spark.range(20, 24), lambda stored: stored.unionByName(spark.range(20, 24)))
    assert table.last_applied() == 0
    for batch in (1, 2):
        table.merge(batch, spark.range(20 * batch, 20 * batch + 4), lambda stored, batch=batch: stored.unionByName(spark.range(20 * batch, 20 * batch + 4)))
    assert sorted(row.id for row in table.rows().collect()) == [*range(24), *range(40, 44)]
