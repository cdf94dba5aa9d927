"""Test the models for held-out accuracy and data leakage."""

from collections import Counter
from datetime import date

import pandas as pd
import pytest

from tests.rows import at, event, frame, incident, records, values
from tidewatch.analysis.rules import CLASSES
from tidewatch.jobs import learning
from tidewatch.learning import incidents, user_return
from tidewatch.learning.ingest_volume import forecast_ingest_volume
from tidewatch.queries.catalog import all_queries
from tidewatch.schemas import EVENTS, INCIDENTS


@pytest.fixture
def held_out(spark, data_root):
    return lambda name: records(all_queries()[name](spark, str(data_root / "sf0.1")))


def area_under_curve(rows, label_col):
    scored_pdf = pd.DataFrame([row for row in rows if row[label_col] is not None])
    positive_ranks = scored_pdf["probability"].rank()[scored_pdf[label_col]]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored_pdf) - len(positive_ranks)
    )


def test_incident_classifier_beats_majority_class_baseline(held_out):
    rows = [
        row
        for row in held_out("learn_incident_classes")
        if row["classification"] in CLASSES
    ]
    correct_count = sum(row["predicted_class"] == row["classification"] for row in rows)
    majority_count = max(Counter(row["classification"] for row in rows).values())
    assert correct_count - majority_count >= 0.2 * len(rows)


def test_false_alarm_model_meets_auc_threshold(held_out):
    assert area_under_curve(held_out("learn_false_alarms"), "is_false_alarm") >= 0.68


def test_user_return_model_meets_auc_threshold(held_out):
    rows = [
        row
        for row in held_out("learn_user_return")
        if row["cohort_date"] <= date(2024, 2, 22)
    ]
    assert area_under_curve(rows, "came_back") >= 0.6


def test_forecast_beats_mean_baseline(held_out):
    forecast_pdf = pd.DataFrame(held_out("learn_ingest_volume"))
    actual = forecast_pdf["actual_count"]
    absolute_error = (actual - forecast_pdf["expected_count"]).abs().sum()
    assert absolute_error <= 0.8 * (actual - actual.mean()).abs().sum()
    assert forecast_pdf["is_anomaly"].mean() <= 0.2


def test_outage_is_flagged_without_affecting_forecast(spark):
    event_times = [at(days=day, hours=12) for day in range(-14, 2)]
    events_df = frame(
        spark, [event(time=time) for time in event_times for _ in range(50)], EVENTS
    )
    forecast_df = forecast_ingest_volume(events_df, at(), hours=72)
    [outage] = records(forecast_df.where("is_anomaly"))
    assert (outage["hour_start"], outage["actual_count"]) == (at(days=2, hours=12), 0)
    assert outage["expected_count"] == pytest.approx(50, rel=0.1)


def test_saved_model_predicts_trained_classes_case_insensitively(spark, warehouse):
    def create_incidents_df(*examples):
        rows = [
            incident(f"i{n}", root_cause_explanation=text, classification=label)
            for n, (text, label) in enumerate(examples)
        ]
        return frame(spark, rows, INCIDENTS)

    train_df = create_incidents_df(
        ("job crashed", CLASSES[3]), ("größe changed", CLASSES[2]), ("job", "odd label")
    )
    learning.save_model(
        incidents.train_incident_classes(train_df), warehouse, "classes"
    )
    test_df = create_incidents_df(
        ("JOB", None), ("GRÖSSE", None), ("größe", None), ("", None), (None, None)
    )
    scored_df = incidents.predict_incident_classes(
        learning.load_model(warehouse, "classes"), test_df
    )
    job_row, upper_row, lower_row = values(
        scored_df, "incident_id", "predicted_class", "confidence"
    )
    assert (job_row[1], upper_row[1]) == (CLASSES[3], CLASSES[2])
    assert upper_row[1:] == lower_row[1:]


@pytest.mark.parametrize("outcomes", [[], ["RESOLVED"], ["FALSE_POSITIVE", "RESOLVED"]])
def test_incident_outcome_does_not_leak_into_prediction(spark, outcomes):
    train_rows = [
        incident(status, status=status, severity=status) for status in outcomes
    ]
    model = incidents.train_false_alarms(frame(spark, train_rows, INCIDENTS))
    test_rows = [
        incident("a"),
        incident("b", status="FALSE_POSITIVE", resolution_notes="noise"),
    ]
    scored_df = incidents.predict_false_alarms(
        model, frame(spark, test_rows, INCIDENTS)
    )
    first, second = values(scored_df, "probability")
    assert 0 <= first == second <= 1


def test_future_events_do_not_leak_into_signup_features(spark):
    events = [event("USER_CREATED", user) for user in ("a", "b")]
    events += [
        event("USER_CREATED", "b", at(days=7), {"country": "fr"}),
        event(time=None),
    ]
    churned_user, returning_user = values(
        user_return.build_signup_features(frame(spark, events, EVENTS))
    )
    assert (churned_user[2], returning_user[2]) == (False, True)
    assert churned_user[3] == returning_user[3]
