"""Expected results of the sales and user analytics queries, in DuckDB SQL."""

from tidewatch.queries import sql_parts as sql

_BASE_CTES = f"""
WITH typed AS MATERIALIZED {sql.EVENTS},
dated AS (SELECT * FROM typed WHERE event_time IS NOT NULL),
placed AS (SELECT * FROM dated WHERE event_type = 'ORDER_PLACED'),
payments AS (SELECT * FROM dated WHERE event_type = 'PAYMENT_PROCESSED'),
signups AS (SELECT * FROM dated WHERE event_type = 'USER_CREATED' AND user_id IS NOT NULL),
cohorts AS (SELECT DISTINCT user_id, date AS cohort_date FROM signups),
active AS (SELECT DISTINCT user_id, date FROM dated WHERE user_id IS NOT NULL)
"""

INTRADAY_REVENUE = f"""{_BASE_CTES},
refreshes AS (
    SELECT date, (date + INTERVAL 15 MINUTES * quarter) AT TIME ZONE 'UTC' AS run_at
    FROM (SELECT date, unnest(range(96)) AS quarter FROM (SELECT DISTINCT date FROM placed)))
SELECT run_at, count(*) AS order_count, {sql.to_money("sum(order_amount)")} AS total_revenue,
    {sql.divide_money("sum(order_amount)", "count(*)")} AS avg_order_value
FROM refreshes JOIN placed USING (date)
WHERE ingested_at <= run_at
GROUP BY run_at
"""

LATE_REVENUE_GAP = f"""{_BASE_CTES}
SELECT date, count(*) AS order_count, count(*) FILTER (missed) AS missed_orders,
    {sql.to_money("sum(order_amount)")} AS total_revenue,
    {sql.to_money("sum(order_amount) FILTER (missed)")} AS missed_revenue,
    max(ingested_at) AS settled_at
FROM (SELECT *, ingested_at AT TIME ZONE 'UTC' > date + TIME '23:45:00' AS missed FROM placed)
GROUP BY date
"""

REVENUE_BY_COUNTRY = f"""{_BASE_CTES}
SELECT date, country, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
    {sql.to_money("sum(order_amount)")} AS total_revenue
FROM (
    SELECT o.*, upper(trim({sql.string("s.properties", "country")}, ' ')) AS country
    FROM placed o LEFT JOIN signups s ON s.user_id = o.user_id AND s.event_time <= o.event_time
    QUALIFY row_number() OVER (
        PARTITION BY o.event_id ORDER BY s.event_time DESC, s.event_id DESC) = 1)
GROUP BY date, country
"""

PAYMENT_METHOD_TOTALS = f"""{_BASE_CTES}
SELECT date, payment_method,
    count(*) FILTER (NOT is_repeat) AS payment_count,
    {sql.to_money("sum(payment_amount) FILTER (NOT is_repeat)")} AS paid_amount,
    count(*) FILTER (is_repeat) AS repeat_count,
    {sql.to_money("sum(payment_amount) FILTER (is_repeat)")} AS repeat_amount
FROM (
    SELECT *, lower(trim({sql.string("properties", "payment_method")}, ' ')) AS payment_method,
        {sql.string("properties", "transaction_id")} AS transaction_id,
        transaction_id IS NOT NULL AND row_number() OVER (
            PARTITION BY transaction_id ORDER BY event_time, event_id) > 1 AS is_repeat
    FROM payments)
GROUP BY date, payment_method
"""

TOP_PRODUCTS = f"""{_BASE_CTES}
SELECT date, category,
    CAST(row_number() OVER (PARTITION BY date, category ORDER BY "views" DESC, product_id) AS INT)
        AS "position",
    product_id, "views", viewers
FROM (
    SELECT date, {sql.string("properties", "category")} AS category,
        {sql.string("properties", "product_id")} AS product_id,
        count(*) AS "views", count(DISTINCT user_id) AS viewers
    FROM dated WHERE event_type = 'PRODUCT_VIEWED' GROUP BY ALL)
WHERE product_id IS NOT NULL
QUALIFY "position" <= 10
"""

STREAM_UNPAID_ORDERS = f"""{_BASE_CTES}
SELECT event_id, user_id, event_time, {sql.to_money("o.order_amount")} AS order_amount
FROM placed o
WHERE user_id IS NOT NULL AND o.order_amount IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM payments p
    WHERE p.user_id = o.user_id AND p.payment_amount = o.order_amount
        AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 60 MINUTES
        AND p.ingested_at BETWEEN o.ingested_at - INTERVAL 24 HOURS
            AND o.ingested_at + INTERVAL 24 HOURS)
"""

SIGNUP_ACTIVITY = f"""{_BASE_CTES}
SELECT user_id, cohort_date,
    bool_or(date - cohort_date = 1) AS active_day_1,
    bool_or(date - cohort_date BETWEEN 1 AND 7) AS active_within_7,
    bool_or(date - cohort_date BETWEEN 1 AND 30) AS active_within_30
FROM cohorts JOIN active USING (user_id)
GROUP BY user_id, cohort_date
"""

ORDERED_FUNNEL = f"""{_BASE_CTES},
joined AS (SELECT user_id, min(event_time) AS signed_up_at FROM signups GROUP BY user_id),
buyers AS (
    SELECT *, (
        SELECT min(event_time) FROM placed o
        WHERE o.user_id = j.user_id AND o.event_time >= j.signed_up_at) AS ordered_at
    FROM joined j)
SELECT {sql.utc_date("signed_up_at")} AS cohort_date, count(*) AS signed_up,
    count(ordered_at) AS ordered,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM payments p
        WHERE p.user_id = b.user_id AND p.event_time >= b.ordered_at)) AS paid,
    avg(epoch_us(ordered_at) - epoch_us(signed_up_at)) / 1e6 AS mean_seconds_to_order
FROM buyers b
GROUP BY 1
"""

RETENTION_MATRIX = f"""{_BASE_CTES}
SELECT cohort_date, day_no, count(*) AS cohort_size, count(a.user_id) AS active_users,
    count(a.user_id) / count(*) AS retention_rate
FROM (SELECT *, CAST(unnest(range(31)) AS INT) AS day_no FROM cohorts) c
LEFT JOIN active a ON a.user_id = c.user_id AND a.date = c.cohort_date + c.day_no
GROUP BY cohort_date, day_no
"""

ACTIVE_USERS = f"""{_BASE_CTES}
SELECT d.date,
    count(DISTINCT user_id) FILTER (a.date = d.date) AS daily_users,
    count(DISTINCT user_id) FILTER (a.date > d.date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT date FROM active) d JOIN active a ON a.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
"""

_ORDER_REVENUE = sql.to_money("sum(order_amount) FILTER (event_type = 'ORDER_PLACED')")

USER_LIFETIME_VALUE = f"""{_BASE_CTES}
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM (
    SELECT user_id, count(*) AS event_count,
        count(*) FILTER (event_type = 'ORDER_PLACED') AS order_count,
        min(event_time) AS first_seen, max(event_time) AS last_seen,
        count(DISTINCT date) AS active_days, {_ORDER_REVENUE} AS total_revenue
    FROM typed WHERE user_id IS NOT NULL GROUP BY user_id)
"""

STREAM_USER_SESSIONS = f"""{_BASE_CTES},
paced AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTES AS after_pause
    FROM dated
    WHERE user_id IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(ingested_at)) <= 3600e6),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paced)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'PRODUCT_VIEWED') AS "views",
    count(*) FILTER (event_type = 'ORDER_PLACED') AS orders,
    {_ORDER_REVENUE} AS revenue
FROM numbered
GROUP BY user_id, visit
"""
