"""User-behaviour jobs: hot items and URLs, distinct visitors, ad clicks,
click blacklists, order timeouts and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import date_of_epoch_seconds
from tidemark.operators.baskets import bought_with
from tidemark.operators.detectors import click_blacklist, passing_clicks, unpaid_orders
from tidemark.operators.joins import reconcile, unmatched_sides
from tidemark.operators.sequences import next_step_outcomes
from tidemark.operators.topk import hot_items, ranking_report
from tidemark.operators.visitors import running_visitors, unique_visitors
from tidemark.operators.windows import tumbling_count
from tidemark.session import job_folder
from tidemark.sources.files import (AD_CLICK_SCHEMA, BEHAVIOR_SCHEMA, ORDER_EVENT_SCHEMA,
                                    access_log_rows, behavior_rows, load_table)
from tidemark.sources.sinks import publish, set_aside, write_with_sides
from tidemark.sources.split import Split

VIEW = "pv"  # the behaviour code of a page view; compared exactly


def behavior(spark: SparkSession, table_dir: str) -> Split:
    """The click stream read with its declared five-field schema."""
    return behavior_rows(load_table(spark, table_dir, "behavior_log", BEHAVIOR_SCHEMA))


def views_of(rows: DataFrame) -> DataFrame:
    """Page views with an item, and their time in epoch ms as ``ts_ms``."""
    return (rows.where((F.col("behavior") == VIEW) & F.col("item_id").isNotNull())
                .withColumn("ts_ms", F.unix_millis("ts")))


def views(spark: SparkSession, table_dir: str) -> DataFrame:
    return views_of(behavior(spark, table_dir).rows)


def read_behavior(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Valid click-stream rows; rows without user, item or time go to ``<folder>/rejected``."""
    return set_aside(behavior(spark, table_dir), folder or job_folder(spark, "read_behavior"))


def hot_items_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three most viewed items per one-hour window sliding by five minutes."""
    return hot_items(views(spark, table_dir), "ts_ms", "item_id", n=3,
                     size="1 hour", slide="5 minutes", measure="views",
                     rows=load_table(spark, table_dir, "behavior_log", BEHAVIOR_SCHEMA).count())


def hot_items_top3(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hot-items ranking, written as a table and read back from it."""
    return publish(hot_items_ranking(spark, table_dir), "hot_items_top3")


def ranking_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hot-items ranking rendered as one text block per window."""
    return ranking_report(hot_items_ranking(spark, table_dir))


def unique_visitors_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    return unique_visitors(views(spark, table_dir), "ts_ms", method="exact")


def unique_visitors_bitmap(spark: SparkSession, table_dir: str) -> DataFrame:
    return unique_visitors(views(spark, table_dir), "ts_ms", method="bitmap")


def unique_visitors_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return unique_visitors(views(spark, table_dir), "ts_ms", method="hll", rsd=0.005)


def running_visitors_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """After every view, its ten-minute window's distinct visitors so far."""
    v = views(spark, table_dir).select("user_id", "item_id", F.col("ts").cast("long").alias("ts"),
                                       "ts_ms")
    out = running_visitors(v, "ts_ms", ["ts", "user_id", "item_id"], user="user_id")
    return out.select("user_id", "item_id", "ts", "window_end", "uv")


def view_to_buy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per item, how many of its viewers saved it and how many bought it, at or after their first view."""
    rows = load_table(spark, table_dir, "behavior_log", BEHAVIOR_SCHEMA)

    def at(*behaviors: str) -> F.Column:
        return F.when(F.col("behavior").isin(*behaviors), F.col("ts"))

    users = rows.groupBy("item_id", "user_id").agg(F.min(at(VIEW)).alias("viewed"), F.max(at("cart", "fav")).alias("saved"), F.max(at("buy")).alias("bought"))
    return users.where("viewed is not null").groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("saved") >= F.col("viewed")).alias("savers"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"))


VIEW_TO_BUY_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts) AS ts FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (b.behavior IN ('cart', 'fav')) AS savers,
       count(DISTINCT v.user_id) FILTER (b.behavior = 'buy') AS buyers
FROM v LEFT JOIN behavior_log b ON b.item_id = v.item_id AND b.user_id = v.user_id AND b.ts >= v.ts
GROUP BY v.item_id
"""

def bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per item, the three other items bought by the greatest number of its buyers."""
    bought = load_table(spark, table_dir, "behavior_log", BEHAVIOR_SCHEMA).where("behavior = 'buy'")
    return bought_with(bought, "user_id", "item_id").withColumnRenamed("other", "other_item_id")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy'),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
          FROM b a JOIN b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank, other_item_id, buyers
FROM pairs QUALIFY rank <= 3
"""

VIEWS_SQL = """
views AS (
  SELECT user_id, item_id, ts, ts * 1000 AS ts_ms FROM behavior_log
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)"""

# Oracle: rank items per sliding window after expanding each view to its 12 windows.
HOT_ITEMS_TOP3_SQL = f"""
WITH {VIEWS_SQL},
expanded AS (
  SELECT (ts_ms // 300000 + i) * 300000 AS window_end, item_id
  FROM views, range(1, 13) AS r(i)),
counts AS (SELECT window_end, item_id, count(*) AS views FROM expanded GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank
  FROM counts)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, views FROM ranked WHERE rank <= 3
"""

RANKING_REPORT_SQL = f"""
WITH top AS ({HOT_ITEMS_TOP3_SQL})
SELECT window_end,
       'window_end=' || window_end || chr(10) || repeat('=', 33) || chr(10)
       || string_agg('ItemViewCount(' || item_id || ',' || window_end || ',' || views || ')' || chr(10),
                     '' ORDER BY rank)
       || repeat('=', 33) || chr(10) AS report
FROM top GROUP BY window_end
"""

UNIQUE_VISITORS_EXACT_SQL = f"""
WITH {VIEWS_SQL}
SELECT (ts_ms // 600000 + 1) * 600000 AS window_end, count(DISTINCT user_id) AS uv
FROM views GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH {VIEWS_SQL},
hashed AS (
  SELECT ts_ms, list_reduce(
           list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
           lambda h, c: (h * 61 + c) % 536870912, 0) AS bit
  FROM views)
SELECT (ts_ms // 600000 + 1) * 600000 AS window_end, count(DISTINCT bit) AS uv
FROM hashed GROUP BY 1
"""

RUNNING_VISITORS_SQL = f"""
WITH {VIEWS_SQL},
w AS (SELECT *, (ts_ms // 600000 + 1) * 600000 AS window_end FROM views),
firsts AS (
  SELECT window_end, user_id, min((ts, user_id, item_id)) AS k FROM w GROUP BY ALL)
SELECT v.user_id, v.item_id, v.ts, v.window_end,
       (SELECT count(*) FROM firsts f
        WHERE f.window_end = v.window_end AND f.k <= (v.ts, v.user_id, v.item_id)) AS uv
FROM w v
"""

READ_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, behavior, to_timestamp(ts) AS ts
FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
"""


# ---------------------------------------------------------------- access log

def access_log(spark: SparkSession, table_dir: str) -> Split:
    """Web-server log lines parsed into (ip, ts, url); bad lines set aside."""
    return access_log_rows(load_table(spark, table_dir, "access_log"))


def read_access_log(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Parsed log lines; lines that do not parse go to ``<folder>/rejected``."""
    return set_aside(access_log(spark, table_dir), folder or job_folder(spark, "read_access_log"))


def hot_urls_top3(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three most requested URLs per one-hour window sliding by one minute."""
    requests = access_log(spark, table_dir).rows.withColumn("ts_ms", F.unix_millis("ts"))
    return hot_items(requests, "ts_ms", "url", n=3, size="1 hour", slide="1 minute",
                     measure="hits", rows=load_table(spark, table_dir, "access_log").count())


ACCESS_LOG_SQL = """
WITH f AS (SELECT string_split(line, ' ') AS p FROM access_log),
t AS (SELECT p[1] AS ip, p[7] AS url,
             CASE WHEN len(p) >= 7 THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS t
      FROM f)
SELECT ip, timezone('UTC', t) AS ts, url FROM t WHERE t IS NOT NULL
"""

READ_ACCESS_LOG_SQL = ACCESS_LOG_SQL

HOT_URLS_TOP3_SQL = f"""
WITH r AS ({ACCESS_LOG_SQL}),
e AS (SELECT (epoch_ms(ts) // 60000 + i) * 60000 AS window_end, url
      FROM r, range(1, 61) AS g(i)),
c AS (SELECT window_end, url, count(*) AS hits FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, url) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, hits FROM k WHERE rank <= 3
"""

# ---------------------------------------------------------------- ad clicks

def ad_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "ad_clicks", AD_CLICK_SCHEMA)


def province_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per province in five-second windows; null provinces left out."""
    c = clicks.where(F.col("province").isNotNull()).withColumn("ts_ms", F.col("ts") * 1000)
    return tumbling_count(c, "ts_ms", ["province"], size="5 seconds", name="n")


def ad_clicks_by_province(spark: SparkSession, table_dir: str) -> DataFrame:
    return province_counts(ad_clicks(spark, table_dir))


BLACKLIST_LIMIT = 3


def click_blacklist_job(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Per user, ad and UTC day: two clicks pass, the third warns, the rest drop.
    ``<folder>/warnings`` gets one row per warned group."""
    groups = click_blacklist(ad_clicks(spark, table_dir), ["user_id", "ad_id"], "ts", limit=BLACKLIST_LIMIT,
                             day=date_of_epoch_seconds("ts"))
    return write_with_sides(groups, folder or job_folder(spark, "click_blacklist"), {"warnings": "warned"})


def blacklist_then_geo_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Province counts over only the clicks the blacklist lets through."""
    clicks = ad_clicks(spark, table_dir)
    order = [F.col(c).asc_nulls_first() for c in ("ts", "province", "city")]
    passed = passing_clicks(clicks, ["user_id", "ad_id"], order, limit=BLACKLIST_LIMIT,
                            day=date_of_epoch_seconds("ts"))
    return province_counts(passed)


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT (ts * 1000 // 5000 + 1) * 5000 AS window_end, province, count(*) AS n
FROM ad_clicks WHERE province IS NOT NULL GROUP BY ALL
"""

CLICK_BLACKLIST_SQL = """
WITH g AS (
  SELECT user_id, ad_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, ts,
         row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts) AS pos
  FROM ad_clicks)
SELECT user_id, ad_id, day, count(*) AS clicks, least(count(*), 2) AS passed,
       count(*) >= 3 AS warned, greatest(count(*) - 3, 0) AS dropped,
       max(CASE WHEN pos = 3 THEN ts END) AS warn_ts
FROM g GROUP BY user_id, ad_id, day
"""

BLACKLIST_THEN_GEO_COUNTS_SQL = """
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400
                               ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS pos
  FROM ad_clicks)
SELECT (ts * 1000 // 5000 + 1) * 5000 AS window_end, province, count(*) AS n
FROM g WHERE pos <= 2 AND province IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- orders and payments

ORDER_TIMEOUT_S = 5
RECONCILE_TOLERANCE_MS = 1000


def order_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order actions with identical rows counted once."""
    return load_table(spark, table_dir, "order_events", ORDER_EVENT_SCHEMA).dropDuplicates()


def order_outcomes(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Per creation: success when payment directly follows within 5 s, else timeout.
    ``<folder>/successes`` and ``<folder>/timeouts`` hold them apart."""
    events = order_events(spark, table_dir)
    found = next_step_outcomes(
        events, ["order_id"], ["ts", "action", "tx_id"], "ts",
        is_start=F.col("action") == "create", is_end=F.col("action") == "pay",
        within=ORDER_TIMEOUT_S, bucket=F.floor(F.col("ts") / 3600))
    outcomes = found.select("order_id", F.col("ts").alias("create_ts"), "outcome",
                            F.when(F.col("outcome") == "success", F.col("_next.ts")).alias("pay_ts"))
    return write_with_sides(outcomes, folder or job_folder(spark, "order_outcomes"),
                            {"successes": "outcome = 'success'", "timeouts": "outcome = 'TimeOut'"})


def unpaid_orders_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders with no non-create event within 5 s of their first creation."""
    return unpaid_orders(order_events(spark, table_dir), "order_id", "action", "ts",
                         start="create", timeout=ORDER_TIMEOUT_S)


def reconciled_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Payments and provider receipts paired by transaction id within one second."""
    pays = (load_table(spark, table_dir, "order_events", ORDER_EVENT_SCHEMA)
            .where((F.col("action") == "pay") & F.col("tx_id").isNotNull())
            .select("tx_id", (F.col("ts") * 1000).alias("pay_ts")))
    receipts = load_table(spark, table_dir, "receipts").select("tx_id", F.col("ts").alias("receipt_ts"))
    return reconcile(pays, receipts, "tx_id", "pay_ts", "receipt_ts", RECONCILE_TOLERANCE_MS)


def payment_reconciliation(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """The reconciled payments; ``<folder>/unmatched_payments`` and ``<folder>/unmatched_receipts``
    get those without a partner in time. A pair too far apart is in both."""
    return write_with_sides(reconciled_payments(spark, table_dir), folder or job_folder(spark, "payment_reconciliation"),
                            {"unmatched_payments": "outcome in ('pay_only', 'apart')",
                             "unmatched_receipts": "outcome in ('receipt_only', 'apart')"})


def unmatched_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Payments and receipts left without a partner, one row per side."""
    return unmatched_sides(reconciled_payments(spark, table_dir), "tx_id")


ORDER_EVENTS_SQL = """
o AS (SELECT DISTINCT * FROM order_events),
s AS (SELECT *, lead(ts) OVER w AS n_ts, lead(action) OVER w AS n_action FROM o
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, action, tx_id NULLS FIRST))"""

ORDER_OUTCOMES_SQL = f"""
WITH {ORDER_EVENTS_SQL}
SELECT order_id, ts AS create_ts,
       CASE WHEN n_ts - ts < 5 AND n_action = 'pay' THEN 'success' ELSE 'TimeOut' END AS outcome,
       CASE WHEN n_ts - ts < 5 AND n_action = 'pay' THEN n_ts END AS pay_ts
FROM s
WHERE action = 'create' AND (n_ts IS NULL OR n_ts - ts >= 5 OR n_action = 'pay')
"""

UNPAID_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_events),
d AS (SELECT order_id, min(ts) + 5 AS deadline FROM o WHERE action = 'create' GROUP BY 1)
SELECT d.order_id, d.deadline FROM d
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = d.order_id AND o.action <> 'create'
                  AND o.ts <= d.deadline)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT tx_id, min(ts) * 1000 AS pay_ts FROM order_events
           WHERE action = 'pay' AND tx_id IS NOT NULL GROUP BY 1),
r AS (SELECT tx_id, min(ts) AS receipt_ts FROM receipts GROUP BY 1)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, pay_ts, receipt_ts,
       CASE WHEN pay_ts IS NULL THEN 'receipt_only' WHEN receipt_ts IS NULL THEN 'pay_only'
            WHEN abs(receipt_ts - pay_ts) <= 1000 THEN 'matched' ELSE 'apart' END AS outcome
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""

UNMATCHED_PAYMENTS_SQL = f"""
WITH x AS ({PAYMENT_RECONCILIATION_SQL})
SELECT tx_id, 'pay' AS side, pay_ts AS ts FROM x WHERE outcome <> 'matched' AND pay_ts IS NOT NULL
UNION ALL
SELECT tx_id, 'receipt', receipt_ts FROM x WHERE outcome <> 'matched' AND receipt_ts IS NOT NULL
"""
