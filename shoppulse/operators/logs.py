"""App logs: routing to typed topics, quarantine, and typed start-up and action rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.json import decoded, has_key, json_int, may_contain, object_keys, parsed_once
from shoppulse.functions.time import local_date, local_hour

# Top-level key of a log and the topic that receives it.
LOG_TOPICS = {
    "start": "STARTUP_LOG",
    "page": "PAGE_LOG",
    "actions": "ACTIONS_LOG",
    "displays": "DISPLAY_LOG",
    "err": "ERROR_LOG",
}

STARTUP_COLUMNS = ["log_id", "mid", "uid", "is_new", "ar", "ba", "ch", "md", "os", "vc", "entry",
                   "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms", "ts", "log_date", "log_hour"]


def _topic_of(key):
    expr = None
    for name, topic in LOG_TOPICS.items():
        expr = F.when(key == name, topic) if expr is None else expr.when(key == name, topic)
    return expr


def route_logs(logs: DataFrame) -> DataFrame:
    """One row per log and top-level key present among the five routed keys.

    A key counts even when its value is null. ``value`` is the body unchanged.
    Bodies that are not JSON objects, and objects with none of the keys, give no
    row (see :func:`log_rejects`). Nothing is deduplicated.
    """
    keys = object_keys("body")
    topics = F.array_distinct(F.filter(F.transform(keys, _topic_of), lambda t: t.isNotNull()))
    return logs.select("log_id", F.explode(topics).alias("topic"), "received_at", F.col("body").alias("value"))


def log_rejects(logs: DataFrame) -> DataFrame:
    """Logs that no topic receives, with reason ``malformed`` or ``no_topic``."""
    keys = F.col("keys")
    routed = F.array(*[F.lit(k) for k in LOG_TOPICS])
    reason = (F.when(keys.isNull(), "malformed")
              .when(~F.arrays_overlap(keys, routed), "no_topic"))
    keyed = parsed_once(logs.select("log_id", "received_at", "body", object_keys("body").alias("keys")))
    return (keyed.select("log_id", reason.alias("reason"), "received_at", "body")
            .where(F.col("reason").isNotNull()))


def parse_startups(logs: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Typed start-up logs: every JSON-object body with a top-level ``start`` key.

    Text fields keep their exact text; integer fields accept JSON whole numbers or
    quoted digits and are null otherwise. ``log_date``/``log_hour`` are the local
    date and hour of ``ts`` read as epoch milliseconds. Nothing is dropped.
    """
    j = F.col("j")
    parsed = (logs.where(may_contain("body", '"start"') & has_key(object_keys("body"), "start"))
              .select("log_id", decoded("body", schemas.STARTUP_BODY).alias("j")))
    starts = parsed_once(parsed.select(
        "log_id",
        j["common"]["mid"].alias("mid"),
        json_int(j["common"]["uid"]).alias("uid"),
        json_int(j["common"]["is_new"], "int").alias("is_new"),
        *[j["common"][c].alias(c) for c in ("ar", "ba", "ch", "md", "os", "vc")],
        j["start"]["entry"].alias("entry"),
        *[json_int(j["start"][c], "int").alias(c)
          for c in ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")],
        json_int(j["ts"]).alias("ts"),
    ))
    # Date and hour name ``ts`` dozens of times: they take the number, not the text it is read from.
    return starts.select("*", local_date("ts", offset_hours).alias("log_date"), local_hour("ts", offset_hours).alias("log_hour"))


def parse_action_logs(logs: DataFrame, must_contain: tuple[str, ...] = ('"actions"',)) -> DataFrame:
    """JSON-object logs that may carry an ``actions`` list, with device, user and time.

    Bodies whose text cannot hold the key (or all of ``must_contain``) are
    skipped before parsing; such a log would have a null list anyway.
    """
    j = F.col("j")
    return parsed_once(
        logs.where(may_contain("body", *must_contain) & object_keys("body").isNotNull())
        .select("log_id", "received_at", decoded("body", schemas.ACTIONS_BODY).alias("j"))
        .select("log_id", "received_at",
                j["common"]["mid"].alias("mid"),
                json_int(j["common"]["uid"]).alias("uid"),
                json_int(j["ts"]).alias("log_ts"),
                F.transform(j["actions"], lambda e: decoded(e, schemas.LOG_ACTION)).alias("actions")))


def parse_actions(logs: DataFrame) -> DataFrame:
    """Typed actions: one row per element of a log's top-level ``actions`` list."""
    a = F.col("a")
    return (parse_action_logs(logs)
            .select("log_id", "mid", "uid", "log_ts", F.posexplode("actions").alias("pos", "a"))
            .select("log_id", "pos", "mid", "uid", "log_ts",
                    a["action_id"].alias("action_id"), a["item"].alias("item"),
                    a["item_type"].alias("item_type"), json_int(a["ts"]).alias("action_ts")))


LATENESS_BANDS = (  # upper bound of each band in microseconds, in order
    ("early", 0),
    ("under_1m", 60 * 1_000_000),
    ("under_1h", 3600 * 1_000_000),
    ("under_1d", 86400 * 1_000_000),
)


def log_delays(logs: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Every JSON-object log with an integer top-level ``ts``: local date and delay.

    ``delay_us`` is ``received_at`` minus ``ts`` in microseconds (negative when a
    log arrives before it was stamped); a difference beyond a long's range is its limit.
    """
    ts = json_int(F.get_json_object("body", "$.ts"))
    return (parsed_once(logs.where(object_keys("body").isNotNull())
                        .select("log_id", "received_at", ts.alias("ts")))
            .where(F.col("ts").isNotNull())
            .select("log_id", "ts", local_date("ts", offset_hours).alias("log_date"),
                    F.coalesce(F.try_subtract(F.unix_micros("received_at"), F.try_multiply("ts", F.lit(1000))),
                               F.when(F.col("ts") > 0, F.lit(-2**63 + 1)).otherwise(F.lit(2**63 - 1))).alias("delay_us")))


def late_log_arrivals(logs: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Log counts by local event date and lateness band."""
    delay = F.col("delay_us")
    band = None
    for name, bound in LATENESS_BANDS:
        band = F.when(delay < bound, name) if band is None else band.when(delay < bound, name)
    band = band.otherwise("over_1d")
    return (log_delays(logs, offset_hours).groupBy("log_date", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("logs")))


def log_delay_quantiles(logs: DataFrame, offset_hours: int = 8, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of arrival delay per local date.

    ``percentile_approx`` keeps a bounded sketch per date and merges partial
    sketches, so the rank error stays below ``1/accuracy`` without sorting a date.
    """
    delay_s = F.col("delay_us") / 1_000_000.0
    q = F.percentile_approx(delay_s, [0.5, 0.95, 0.99], accuracy)
    return (log_delays(logs, offset_hours).groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("log_date", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))
