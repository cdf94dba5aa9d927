"""Jobs that train a model on historical data, save it, and score newer data."""

from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from tidewatch.functions.times import instant
from tidewatch.learning import incidents, user_return
from tidewatch.plans.frames import ensure_parallelism
from tidewatch.plans.scratch import materialize
from tidewatch.sources.warehouse import Warehouse

INCIDENT_CLASSES_MODEL = "incident_classes"
FALSE_ALARMS_MODEL = "false_alarms"
USER_RETURN_MODEL = "user_return"


def learn_incident_classes(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Train a classifier on incidents created before ``cutoff``, and classify the rest."""
    train_df, score_df = _split_incidents(warehouse, cutoff)
    model = save_model(
        incidents.train_incident_classes(train_df), warehouse, INCIDENT_CLASSES_MODEL
    )
    return incidents.predict_incident_classes(model, score_df)


def learn_false_alarms(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Train a false alarm model on incidents created before ``cutoff``, and score the rest."""
    train_df, score_df = _split_incidents(warehouse, cutoff)
    model = save_model(
        incidents.train_false_alarms(train_df), warehouse, FALSE_ALARMS_MODEL
    )
    return incidents.predict_false_alarms(model, score_df)


def learn_user_return(warehouse: Warehouse, last_cohort: date) -> DataFrame:
    """Train on cohorts up to ``last_cohort``, and score sign-ups after its return window ends."""
    users = materialize(user_return.build_signup_features(warehouse.events.read()))
    days_after_cutoff = datediff("cohort_date", lit(last_cohort))
    model = save_model(
        user_return.train_user_return(users.where(days_after_cutoff <= 0)),
        warehouse,
        USER_RETURN_MODEL,
    )
    return user_return.predict_user_return(
        model, users.where(days_after_cutoff > user_return.RETURN_WINDOW_DAYS)
    )


def save_model(
    model: PipelineModel | None, warehouse: Warehouse, name: str
) -> PipelineModel | None:
    """Save the model, unless it is None, as the latest version of ``name``, and return it."""
    if model is not None:
        model_folder = warehouse.root.child(f"models/{name}")
        model_folder.commit_with(model.save, model_folder.next_number(), "model")
    return model


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest model saved under ``name`` for scoring, or return None if there is none."""
    latest_commit = next(warehouse.root.child(f"models/{name}").commits(), None)
    return PipelineModel.load(latest_commit.path) if latest_commit else None


def _split_incidents(
    warehouse: Warehouse, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    incidents_df = ensure_parallelism(warehouse.incidents.read())
    is_before_cutoff = col("created_at") < instant(cutoff)
    return incidents_df.where(is_before_cutoff), incidents_df.where(~is_before_cutoff)
