"""Models that classify incidents and detect false alarms."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    floor,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    upper,
    when,
)

from tidewatch.analysis.rules import CLASSES
from tidewatch.functions.text import word_ngrams
from tidewatch.functions.times import hour_of_day
from tidewatch.learning.classifiers import (
    fit_binary,
    fit_multiclass,
    token,
    with_predicted_class,
    with_probability,
)
from tidewatch.schemas import FALSE_POSITIVE, RESOLVED

FALSE_ALARM_REG_PARAM = 0.005


def train_incident_classes(incidents: DataFrame) -> PipelineModel | None:
    """Train a classifier on explanations labelled with one of the five standard classes."""
    labelled = _explanation_tokens(
        incidents.where(col("classification").isin(*CLASSES))
    )
    return fit_multiclass(labelled.withColumnRenamed("classification", "label"))


def predict_incident_classes(
    model: PipelineModel | None, incidents: DataFrame
) -> DataFrame:
    """Return the stored and predicted class of each incident that has an explanation."""
    return with_predicted_class(model, _explanation_tokens(incidents))


def train_false_alarms(incidents: DataFrame) -> PipelineModel | None:
    """Train a false alarm classifier on closed incidents."""
    closed = _detection_tokens(incidents).where("is_false_alarm IS NOT NULL")
    return fit_binary(
        closed.withColumnRenamed("is_false_alarm", "label"), FALSE_ALARM_REG_PARAM
    )


def predict_false_alarms(
    model: PipelineModel | None, incidents: DataFrame
) -> DataFrame:
    """Return each incident's false alarm probability and its actual outcome, if known."""
    return with_probability(model, _detection_tokens(incidents))


def _explanation_tokens(incidents: DataFrame) -> DataFrame:
    """Extract unigrams and bigrams from each explanation.

    The opening clause states the cause, so its n-grams are also added as separate features.
    """
    opening_clause = regexp_extract("root_cause_explanation", r"^[^,.;]*", 0)
    ngrams = concat("words", word_ngrams(col("words"), 2))
    opening_ngrams = concat("opening", word_ngrams(col("opening"), 2))
    tokens = concat(
        ngrams, transform(opening_ngrams, lambda ngram: token("opening", ngram))
    )
    return (
        incidents.where("root_cause_explanation <> ''")
        .withColumns(
            {
                "words": _tokenize("root_cause_explanation"),
                "opening": _tokenize(opening_clause),
            }
        )
        .select("incident_id", "classification", tokens.alias("tokens"))
    )


def _detection_tokens(incidents: DataFrame) -> DataFrame:
    """Build features only from data available at detection time, to avoid target leakage."""
    hour = hour_of_day("detected_at")
    categorical_tokens = array(
        token("severity", "severity"),
        token("class", "classification"),
        token("eighth_of_day", floor(hour / 3)),
        token("quarter_of_day", floor(hour / 6)),
    )
    component_tokens = transform(
        "affected_components", lambda name: token("component", name)
    )
    token_arrays = array(
        categorical_tokens, component_tokens, _tokenize("root_cause_explanation")
    )
    status = col("status")
    is_false_alarm = when(
        status.isin(FALSE_POSITIVE, RESOLVED), status == FALSE_POSITIVE
    )
    return incidents.select(
        "incident_id",
        is_false_alarm.alias("is_false_alarm"),
        flatten(array_compact(token_arrays)).alias("tokens"),
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(upper(text)), lit(r"\p{L}+"), 0)
