"""Sales and user analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import learning
from tidewatch.jobs.marts import refresh_user_sketches
from tidewatch.operators import sales, sketches, users
from tidewatch.sources.inputs import scan_table, stream_table
from tidewatch.sources.warehouse import Warehouse
from tidewatch.streaming import shop
from tidewatch.streaming.runner import Heartbeat

LAST_TRAINING_COHORT = date(2024, 1, 31)


def intraday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative revenue as of every 15-minute refresh."""
    return sales.intraday_revenue(_events(spark, data_dir))


def late_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving orders and revenue missed by refreshing only the current day."""
    return sales.late_revenue_gap(_events(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by the country of each buyer's latest sign-up as of the order."""
    return sales.revenue_by_country(_events(spark, data_dir))


def payment_method_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by date and method, reporting duplicate charges separately."""
    return sales.payment_method_totals(_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products per date and category."""
    return sales.top_products(_events(spark, data_dir))


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the event stream with no matching payment within the following hour."""
    warehouse = Warehouse.temporary(spark)
    Heartbeat(warehouse.stream_folder(shop.UNPAID_ORDERS)).close()
    events = stream_table(spark, data_dir, "raw_events")
    shop.start_unpaid_orders(events, warehouse).awaitTermination()
    return warehouse.unpaid_orders.read()


def signup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user returned the day after sign-up, within 7 days and within 30 days."""
    return users.signup_activity(_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who signed up, then ordered, then paid, by first sign-up date."""
    return users.ordered_funnel(_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each sign-up cohort from day 0 through day 30."""
    return users.retention_matrix(_events(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts."""
    return users.active_users(_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active user counts from stored daily sketches."""
    warehouse = Warehouse.temporary(spark, event_history=_events(spark, data_dir))
    refresh_user_sketches(warehouse)
    return sketches.approx_active_users(warehouse.user_sketches.read())


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity metrics, total revenue and revenue rank."""
    return users.user_lifetime_value(_events(spark, data_dir))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user and aggregate views, orders and revenue per session."""
    warehouse = Warehouse.temporary(spark)
    Heartbeat(warehouse.stream_folder(shop.USER_SESSIONS)).close()
    events = stream_table(spark, data_dir, "raw_events")
    shop.start_user_sessions(events, warehouse).awaitTermination()
    return warehouse.user_sessions.read()


def learn_user_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each recent sign-up's probability of returning within a week."""
    warehouse = Warehouse.temporary(spark, event_history=_events(spark, data_dir))
    return learning.learn_user_return(warehouse, LAST_TRAINING_COHORT)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_events")
