"""Table-level entry points: each takes a session and the folder holding the
input tables and returns one result DataFrame.

Default parameters (report date, keywords, consumer group, pages) are the
values the dashboards ask for; every function accepts others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import (activity, alerts, baskets, changes, credit, documents, employees, graph, logs, offsets, orders,
                                 sales, search, users, visits, words)
from shoppulse.plans import daily_runs, mirror, reports, shop
from shoppulse.session import pin, scratch_path
from shoppulse.sources.tables import read_table, table_path
from shoppulse.sources.topics import TOPIC_TABLES, from_offsets, read_topics

REPORT_DATE = "2024-03-06"
SEARCH_KEYWORD = "red widget"
RANKED_KEYWORD = "Rosé gold"
EMP_QUERY = "shopping hiking"
GMV_GROUP = "gmv_app"
USERS_AS_OF = "2024-03-06T16:00:00Z"  # 2024-03-07 00:00 in UTC+8


def _app_logs(spark, base):
    return read_table(spark, base, "app_logs")


# --- app logs -------------------------------------------------------------------------

def collect_app_logs(spark: SparkSession, base: str) -> DataFrame:
    return logs.route_logs(_app_logs(spark, base))


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_rejects(_app_logs(spark, base))


def startup_logs_parsed(spark: SparkSession, base: str) -> DataFrame:
    return logs.parse_startups(_app_logs(spark, base)).select(*logs.STARTUP_COLUMNS)


def action_logs_parsed(spark: SparkSession, base: str) -> DataFrame:
    return logs.parse_actions(_app_logs(spark, base))


def late_log_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return logs.late_log_arrivals(_app_logs(spark, base))


def log_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_delay_quantiles(_app_logs(spark, base))


def startup_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Start-up logs the daily active table cannot key: no usable device or time."""
    return activity.startup_rejects(logs.parse_startups(_app_logs(spark, base))).select(
        "log_id", "reason", "mid", "ts")


def daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    return activity.first_startups(logs.parse_startups(_app_logs(spark, base)))


def dau_by_date(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_date(daily_active_devices(spark, base))


def dau_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_hour(daily_active_devices(spark, base))


def dau_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_by_channel(daily_active_devices(spark, base))


def new_devices_by_date(spark: SparkSession, base: str) -> DataFrame:
    return activity.new_devices_by_date(daily_active_devices(spark, base))


def new_devices_on_date(spark: SparkSession, base: str, day: str = REPORT_DATE) -> DataFrame:
    return activity.new_devices_on_date(daily_active_devices(spark, base), day)


def known_devices_before(spark: SparkSession, base: str, day: str = REPORT_DATE) -> DataFrame:
    return activity.known_devices_before(daily_active_devices(spark, base), day)


def device_next_day_retention(spark: SparkSession, base: str) -> DataFrame:
    return activity.device_next_day_retention(daily_active_devices(spark, base))


def approx_daily_active_devices(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_daily_active_devices(logs.parse_startups(_app_logs(spark, base)))


def approx_top_favored_items(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Most favoured items. Counts are exact: the per-item count is partially
    aggregated per task, and the top ``k`` is a bounded top-k merge."""
    acts = logs.parse_actions(_app_logs(spark, base))
    counts = (acts.where((F.col("action_id") == "favor_add") & F.col("item").isNotNull())
              .groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("favors_est")))
    return counts.orderBy(F.desc("favors_est"), F.asc("item")).limit(k)


def _usable_actions(spark, base, *needles, by_arrival=False):
    """Usable action logs whose text names all ``needles``; others aren't parsed."""
    return alerts.usable_action_logs(logs.parse_action_logs(_app_logs(spark, base), ('"actions"', *needles)), by_arrival)


def _alert_inputs(spark, base, by_arrival=False):
    """All action logs, and the few that can hold the trigger.

    The rule reads the second first. It then needs the others for suspect users only,
    so they are filtered as they are scanned and never stored."""
    return {"usable": _usable_actions(spark, base, by_arrival=by_arrival),
            "seeds": _usable_actions(spark, base, alerts.TRIGGER_ACTION, by_arrival=by_arrival)}


def suspect_device_users(spark: SparkSession, base: str) -> DataFrame:
    return alerts.suspect_device_users(**_alert_inputs(spark, base))


def alert_windows(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_windows(_usable_actions(spark, base, alerts.TRIGGER_ACTION))


def shared_device_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.shared_device_alerts(**_alert_inputs(spark, base))


def shared_device_alerts_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    return alerts.shared_device_alerts(**_alert_inputs(spark, base, by_arrival=True))


def alerts_by_day(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alerts_by_day(shared_device_alerts(spark, base))


def orders_of_alerted_users(spark: SparkSession, base: str) -> DataFrame:
    return alerts.orders_of_alerted_users(shared_device_alerts(spark, base), _orders(spark, base))


def device_user_clusters(spark: SparkSession, base: str) -> DataFrame:
    return graph.device_user_clusters(graph.device_user_links(_app_logs(spark, base)))


def shopping_funnel(spark: SparkSession, base: str) -> DataFrame:
    return visits.shopping_funnel(_app_logs(spark, base))


def display_click_rates(spark: SparkSession, base: str) -> DataFrame:
    return visits.display_click_rates(_app_logs(spark, base))


def error_free_devices(spark: SparkSession, base: str) -> DataFrame:
    return visits.error_free_devices(_app_logs(spark, base))


# --- orders, lines, users ---------------------------------------------------------

def _orders(spark, base):
    return orders.parse_orders(read_table(spark, base, "order_msgs"))


def _lines(spark, base):
    return orders.parse_order_lines(read_table(spark, base, "order_line_msgs"))


def _users(spark, base):
    return orders.parse_users(read_table(spark, base, "user_msgs"))


def orders_parsed(spark: SparkSession, base: str) -> DataFrame:
    return _orders(spark, base)


def order_lines_parsed(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).drop("order_price_text")


def order_message_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_message_duplicates(read_table(spark, base, "order_msgs"))


def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Order messages left out of order value, with their verdict."""
    return orders.order_rejects(_orders(spark, base)).select(
        "topic_partition", "topic_offset", "arrived_at", "id", "create_time", "verdict")


def hourly_order_value(spark: SparkSession, base: str) -> DataFrame:
    return orders.hourly_order_value(_orders(spark, base))


def gmv_by_date(spark: SparkSession, base: str) -> DataFrame:
    return orders.gmv_by_date(_orders(spark, base))


def order_value_by_province(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_value_by_province(_orders(spark, base))


def order_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_amount_quantiles(_orders(spark, base))


def user_dimension(spark: SparkSession, base: str) -> DataFrame:
    return users.latest_users(_users(spark, base))


def user_dimension_as_of(spark: SparkSession, base: str, as_of: str = USERS_AS_OF) -> DataFrame:
    return (users.latest_users(_users(spark, base), as_of)
            .select("id", "login_name", "user_level", "birthday", "gender", "arrived_at"))


def sale_detail(spark: SparkSession, base: str) -> DataFrame:
    return sales.sale_detail(_lines(spark, base), _orders(spark, base), user_dimension(spark, base))


def sale_detail_buffered_join(spark: SparkSession, base: str) -> DataFrame:
    return sales.sale_detail_buffered(_lines(spark, base), _orders(spark, base), user_dimension(spark, base))


def unmatched_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return sales.unmatched_order_lines(_lines(spark, base), _orders(spark, base))


def line_arrival_gaps(spark: SparkSession, base: str) -> DataFrame:
    return sales.line_arrival_gaps(_lines(spark, base), _orders(spark, base))


def orders_lines_full_outer(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_lines_full_outer(_lines(spark, base), _orders(spark, base))


def top_skus_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return sales.top_skus_by_revenue(_lines(spark, base), _orders(spark, base))


def also_bought_products(spark: SparkSession, base: str) -> DataFrame:
    return baskets.also_bought_products(_lines(spark, base))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    return baskets.abandoned_carts(logs.parse_actions(_app_logs(spark, base)), _orders(spark, base), _lines(spark, base))


def order_value_by_last_visit(spark: SparkSession, base: str) -> DataFrame:
    return credit.order_value_by_last_visit(_app_logs(spark, base), _orders(spark, base))


def sales_by_user_level(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_user_level(sale_detail(spark, base))


# --- topics and offsets -----------------------------------------------------------

def offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    return offsets.offset_ranges(read_topics(spark, base))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return offsets.consumer_lag(read_topics(spark, base), read_table(spark, base, "consumer_offsets"))


def messages_after_offsets(spark: SparkSession, base: str, group: str = GMV_GROUP,
                           topic: str = "ORDER_INFO") -> DataFrame:
    msgs = read_table(spark, base, TOPIC_TABLES[topic])
    return from_offsets(msgs, read_table(spark, base, "consumer_offsets"), group, topic).select(
        "topic_partition", "topic_offset", "arrived_at", "value")


def topic_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return offsets.topic_preview(read_topics(spark, base), n)


# --- change capture ---------------------------------------------------------------

def capture_db_changes(spark: SparkSession, base: str) -> DataFrame:
    return changes.capture_db_changes(read_table(spark, base, "binlog_entries"))


def capture_order_inserts(spark: SparkSession, base: str) -> DataFrame:
    return changes.capture_order_inserts(read_table(spark, base, "binlog_entries"))


def order_status_latest(spark: SparkSession, base: str) -> DataFrame:
    return changes.order_status_latest(read_table(spark, base, "binlog_entries"))


def mirror_shop_database(spark: SparkSession, base: str) -> DataFrame:
    """Run the mirror job over the whole change log and read the copied tables."""
    out = scratch_path(spark, "mirror")
    mirror.mirror_database(spark, table_path(base, "binlog_entries"), out)
    return mirror.read_mirror(spark, out)


# --- whole jobs --------------------------------------------------------------------

def order_value_daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run the order value job for every day of the topic and report what each run read."""
    out = scratch_path(spark, "daily-runs")
    daily_runs.run_all_days(spark, table_path(base, "order_msgs"), table_path(base, "consumer_offsets"), out)
    return daily_runs.read_runs(spark, out)


def shop_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Build all tables of the shop from logs and database changes and read the daily totals."""
    out = scratch_path(spark, "shop")
    shop.build_shop(spark, table_path(base, "app_logs"), table_path(base, "binlog_entries"), out)
    return shop.read_totals(spark, out)


# --- dashboards and search ---------------------------------------------------------

def realtime_total_report(spark: SparkSession, base: str, day: str = REPORT_DATE) -> DataFrame:
    daily = pin(daily_active_devices(spark, base))  # read twice: active and new devices
    return reports.realtime_total(daily, hourly_order_value(spark, base), day)


def realtime_hours_dau_report(spark: SparkSession, base: str, day: str = REPORT_DATE) -> DataFrame:
    return reports.realtime_hours_dau(daily_active_devices(spark, base), day)


def realtime_hours_gmv_report(spark: SparkSession, base: str, day: str = REPORT_DATE) -> DataFrame:
    return reports.realtime_hours_gmv(hourly_order_value(spark, base), day)


def _day_hits(spark, base, day, keyword):
    return search.search_hits(sale_detail(spark, base).where(F.col("dt") == day), "sku_name", keyword)


def sale_detail_search(spark: SparkSession, base: str, day: str = REPORT_DATE,
                       keyword: str = SEARCH_KEYWORD) -> DataFrame:
    return search.sale_search_summary(_day_hits(spark, base, day, keyword))


def sale_gender_facet(spark: SparkSession, base: str, day: str = REPORT_DATE,
                      keyword: str = SEARCH_KEYWORD) -> DataFrame:
    return search.terms_facet(_day_hits(spark, base, day, keyword), "user_gender", 2)


def sale_age_facet(spark: SparkSession, base: str, day: str = REPORT_DATE,
                   keyword: str = SEARCH_KEYWORD) -> DataFrame:
    return search.terms_facet(_day_hits(spark, base, day, keyword), "user_age", 150, term_name="age")


def sku_search_page(spark: SparkSession, base: str, day: str = REPORT_DATE, keyword: str = SEARCH_KEYWORD,
                    page: int = 2, size: int = 5) -> DataFrame:
    hits = _day_hits(spark, base, day, keyword)
    return search.page_of_hits(hits, "order_detail_id", page, size).select(
        "rank", "order_detail_id", "score", "sku_name", "sku_price", "user_gender", "user_age", "order_id")


def sku_search_ranked(spark: SparkSession, base: str, keyword: str = RANKED_KEYWORD) -> DataFrame:
    hits = search.search_hits(sale_detail(spark, base), "sku_name", keyword)
    return (search.global_rank(hits, [F.desc("score"), F.asc("order_detail_id")])
            .select("rank", "order_detail_id", "dt", "sku_name", "score"))


# --- words, employees, documents ---------------------------------------------------

def word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(read_table(spark, base, "documents"))


def employee_request_validation(spark: SparkSession, base: str) -> DataFrame:
    return employees.validate_requests(read_table(spark, base, "employee_ops")).select(
        "op_seq", "op", "id", "verdict")


def employee_requests(spark: SparkSession, base: str) -> DataFrame:
    return employees.apply_requests(read_table(spark, base, "employees"), read_table(spark, base, "employee_ops"))


def employee_lookup(spark: SparkSession, base: str) -> DataFrame:
    return employees.lookup_requests(read_table(spark, base, "employees"), read_table(spark, base, "employee_ops"))


def emp_doc_bulk_write(spark: SparkSession, base: str) -> DataFrame:
    return documents.apply_bulk(read_table(spark, base, "emp_docs"), read_table(spark, base, "emp_doc_ops"))


def emp_doc_search_summary(spark: SparkSession, base: str, query: str = EMP_QUERY) -> DataFrame:
    return search.search_summary(read_table(spark, base, "emp_docs"), "hobby", query, "gender", "age")


def emp_doc_search_hits(spark: SparkSession, base: str, query: str = EMP_QUERY, page: int = 1,
                        size: int = 10) -> DataFrame:
    hits = search.search_hits(read_table(spark, base, "emp_docs"), "hobby", query)
    return search.page_of_hits(hits, "doc_id", page, size).select(
        "rank", "doc_id", "score", "empid", "name", "age", "gender", "hobby")
