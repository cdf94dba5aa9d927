"""A model that predicts from sign-up day activity whether a user will return within a week."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lead,
    least,
    lit,
    struct,
    trim,
    upper,
    weekday,
    when,
)

from tidewatch.functions.times import hour_of_day, utc_date
from tidewatch.learning.classifiers import fit_binary, token, with_probability
from tidewatch.operators.events import is_event_type, with_properties
from tidewatch.operators.users import filter_identified_events
from tidewatch.schemas import ORDER_PLACED, USER_CREATED

RETURN_WINDOW_DAYS = 7
RETURN_REG_PARAM = 0.003
EVENT_COUNT_THRESHOLDS = (2, 3, 4, 5, 6, 8, 10, 15, 25, 50)


def build_signup_features(events: DataFrame) -> DataFrame:
    """Return each user's first sign-up date, that day's ``tokens`` and the ``came_back`` label."""
    is_signup = is_event_type(USER_CREATED)
    daily_activity = (
        with_properties(
            filter_identified_events(events), strings=["country"], only=is_signup
        )
        .groupBy("user_id", utc_date("event_time").alias("date"))
        .agg(
            count("*").alias("events"),
            count_if(is_event_type(ORDER_PLACED)).alias("orders"),
            F.min(when(is_signup, struct("event_time", "country"))).alias("signup"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    # One token per threshold lets a linear model fit a nonlinear effect of the event count.
    activity_tokens = [
        token(f"events>={threshold}", col("events") >= threshold)
        for threshold in EVENT_COUNT_THRESHOLDS
    ]
    tokens = array(
        *activity_tokens,
        token("orders", least("orders", lit(3))),
        token("country", upper(trim("signup.country"))),
        token("quarter_of_day", floor(hour_of_day("signup.event_time") / 6)),
        token("is_weekend", weekday("date") >= 5),
    )
    return (
        daily_activity.withColumn("signup_days", count("signup").over(user_window))
        .withColumn("pause", datediff(lead("date").over(user_window), "date"))
        .where("signup IS NOT NULL AND signup_days = 1")
        .select(
            "user_id",
            col("date").alias("cohort_date"),
            coalesce(col("pause") <= RETURN_WINDOW_DAYS, lit(False)).alias("came_back"),
            tokens.alias("tokens"),
        )
    )


def train_user_return(users: DataFrame) -> PipelineModel | None:
    """Train on rows from :func:`build_signup_features`. Their return window must have ended."""
    return fit_binary(users.withColumnRenamed("came_back", "label"), RETURN_REG_PARAM)


def predict_user_return(model: PipelineModel | None, users: DataFrame) -> DataFrame:
    """Predict the probability of returning for each row from :func:`build_signup_features`."""
    return with_probability(model, users)
