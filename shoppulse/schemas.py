"""Explicit schemas of every input table and message payload.

Nothing is inferred: readers bind these schemas, and JSON payloads are parsed
with leaves as text so that quoted numbers survive and are cast afterwards.
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APP_LOGS = _struct(("log_id", L), ("received_at", TS), ("body", S))

# Envelope shared by the three change topics (a subset of a Kafka record).
TOPIC_MESSAGES = _struct(("topic_partition", I), ("topic_offset", L), ("arrived_at", TS), ("value", S))

CHANGE_ROW = T.ArrayType(T.ArrayType(_struct(("name", S), ("value", S))))
BINLOG_ENTRIES = _struct(
    ("entry_id", L), ("log_file", S), ("log_pos", L), ("executed_at", TS),
    ("database_name", S), ("table_name", S), ("entry_type", S), ("op", S), ("rows", CHANGE_ROW))

CONSUMER_OFFSETS = _struct(("group_id", S), ("topic", S), ("topic_partition", I), ("until_offset", L))

EMPLOYEES = _struct(("id", L), ("last_name", S), ("gender", S), ("email", S))
EMPLOYEE_OPS = _struct(("op_seq", L), ("op", S), ("id", L), ("last_name", S), ("gender", S), ("email", S))

EMP_DOC_FIELDS = (("empid", L), ("age", I), ("balance", D), ("name", S), ("gender", S), ("hobby", S))
EMP_DOCS = _struct(("doc_id", S), *EMP_DOC_FIELDS)
EMP_DOC_OPS = _struct(("op_seq", L), ("action", S), ("doc_id", S), *EMP_DOC_FIELDS)

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

TABLES = {
    "app_logs": APP_LOGS,
    "order_msgs": TOPIC_MESSAGES,
    "order_line_msgs": TOPIC_MESSAGES,
    "user_msgs": TOPIC_MESSAGES,
    "binlog_entries": BINLOG_ENTRIES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "employees": EMPLOYEES,
    "employee_ops": EMPLOYEE_OPS,
    "emp_docs": EMP_DOCS,
    "emp_doc_ops": EMP_DOC_OPS,
    "documents": DOCUMENTS,
}

# --- JSON payloads: every leaf is read as text (numbers keep their digits). ---

LOG_COMMON = _struct(*[(k, S) for k in ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")])
LOG_START = _struct(*[(k, S) for k in ("entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")])
LOG_ACTION = _struct(("action_id", S), ("item", S), ("item_type", S), ("ts", S))

STARTUP_BODY = _struct(("common", LOG_COMMON), ("start", LOG_START), ("ts", S))
# Actions are read as raw element texts and parsed one by one, so a malformed
# element does not discard the rest of its list.
ACTIONS_BODY = _struct(("common", LOG_COMMON), ("actions", T.ArrayType(S)), ("ts", S))
COMMON_BODY = _struct(("common", LOG_COMMON), ("ts", S))
LOG_PAGE = _struct(("page_id", S), ("item", S), ("item_type", S))
LOG_DISPLAY = _struct(("display_type", S), ("item", S), ("item_type", S), ("pos_id", S))
PAGE_BODY = _struct(("common", LOG_COMMON), ("page", LOG_PAGE), ("ts", S))
DISPLAY_BODY = _struct(("common", LOG_COMMON), ("page", LOG_PAGE), ("displays", T.ArrayType(S)), ("ts", S))
ERROR_BODY = _struct(("common", LOG_COMMON), ("err", S), ("ts", S))

ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body")
ORDER_VALUE = _struct(*[(k, S) for k in ORDER_FIELDS])

ORDER_LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "order_price", "img_url", "sku_num")
ORDER_LINE_VALUE = _struct(*[(k, S) for k in ORDER_LINE_FIELDS])

USER_FIELDS = ("id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
               "birthday", "gender", "create_time", "operate_time")
USER_VALUE = _struct(*[(k, S) for k in USER_FIELDS])
