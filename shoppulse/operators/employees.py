"""Employee table requests: validation, replay of a request log, point lookups.

The request log is replayed with plain aggregates rather than row by row. An id
is created once (present at the start, or by an insert), may be updated and may
be deleted; since inserted ids are always new, a row's final state is decided
by its creation, its last update and its last delete, compared by sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.ranking import global_row_number

VALID_OPS = ("select", "insert", "update", "delete")
FIELDS = ("last_name", "gender", "email")
BEFORE_ALL = -(2 ** 63)


def validate_requests(ops: DataFrame) -> DataFrame:
    """verdict: ``unknown_op`` (not exactly a valid op), ``missing_id``, or ``ok``."""
    op = F.col("op")
    verdict = (F.when(op.isNull() | ~op.isin(*VALID_OPS), "unknown_op")
               .when((op != "insert") & F.col("id").isNull(), "missing_id")
               .otherwise("ok"))
    return ops.withColumn("verdict", verdict)


def _events(employees: DataFrame, ops: DataFrame) -> DataFrame:
    """Creation, update, delete (and select) events per id, ordered by ``seq``."""
    valid = validate_requests(ops).where(F.col("verdict") == "ok")
    vals = F.struct(*[F.col(c) for c in FIELDS]).alias("vals")
    start = employees.select("id", F.lit(BEFORE_ALL).alias("seq"), F.lit("create").alias("kind"), vals)
    top_id = F.coalesce(employees.select(F.max("id")).scalar(), F.lit(0))
    inserts = global_row_number(valid.where(F.col("op") == "insert"), [F.col("op_seq")], "k")
    created = inserts.select((top_id + F.col("k")).alias("id"), F.col("op_seq").alias("seq"),
                             F.lit("create").alias("kind"), vals)
    others = valid.where(F.col("op") != "insert").select(
        "id", F.col("op_seq").alias("seq"), F.col("op").alias("kind"), vals)
    return start.unionByName(created).unionByName(others)


def _state(kind, seq, vals):
    creation = F.min(F.when(kind == "create", F.struct(seq.alias("seq"), vals.alias("vals"))))
    last_delete = F.max(F.when(kind == "delete", seq))
    last_update = F.max(F.when(kind == "update", F.struct(seq.alias("seq"), vals.alias("vals"))))
    return creation, last_delete, last_update


def _resolve(c, d, u):
    exists = c.isNotNull() & (d.isNull() | (d < c["seq"]))
    vals = F.when(u.isNotNull() & (u["seq"] > c["seq"]), u["vals"]).otherwise(c["vals"])
    return exists, vals


def apply_requests(employees: DataFrame, ops: DataFrame) -> DataFrame:
    """The employee table after every valid request, in ``op_seq`` order.

    Inserts get ids ``max(id) + k`` for the k-th valid insert; updates overwrite
    all fields (nulls included) of an existing id only; deletes remove it.
    """
    ev = _events(employees, ops)
    c, d, u = _state(F.col("kind"), F.col("seq"), F.col("vals"))
    state = ev.groupBy("id").agg(c.alias("c"), d.alias("d"), u.alias("u"))
    exists, vals = _resolve(F.col("c"), F.col("d"), F.col("u"))
    return state.where(exists).select("id", *[vals[f].alias(f) for f in FIELDS])


def _combine(a, b, part: str):
    """Merge two partial states (creation: min, delete: max, update: max)."""
    if part == "c":
        return F.least(a, b)
    return F.greatest(a, b)


def lookup_requests(employees: DataFrame, ops: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Answer each valid select with the row as it stood just before it.

    The state of an id before a request is a running aggregate over its earlier
    events. To keep one very busy id from landing in one task, events are cut
    into chunks of ``chunk`` consecutive sequence numbers: each (id, chunk) is
    summarized, the few summaries of an id are combined into exclusive prefixes,
    and the running state inside a chunk starts from its prefix. Every window
    then holds at most one chunk of one id.
    """
    ev = _events(employees, ops).withColumn("chunk", F.floor(F.col("seq") / chunk))
    c, d, u = _state(F.col("kind"), F.col("seq"), F.col("vals"))
    summary = ev.groupBy("id", "chunk").agg(c.alias("sc"), d.alias("sd"), u.alias("su"))
    earlier = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select("id", "chunk", F.min("sc").over(earlier).alias("pc"),
                            F.max("sd").over(earlier).alias("pd"), F.max("su").over(earlier).alias("pu"))
    before = Window.partitionBy("id", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = ev.select("id", "chunk", "seq", "kind", c.over(before).alias("rc"), d.over(before).alias("rd"),
                        u.over(before).alias("ru"))
    asof = (running.where(F.col("kind") == "select").join(prefix, ["id", "chunk"], "left")
            .select("id", "seq", _combine(F.col("pc"), F.col("rc"), "c").alias("c"),
                    _combine(F.col("pd"), F.col("rd"), "d").alias("d"),
                    _combine(F.col("pu"), F.col("ru"), "u").alias("u")))
    exists, vals = _resolve(F.col("c"), F.col("d"), F.col("u"))
    return asof.select(F.col("seq").alias("op_seq"), "id", exists.alias("found"),
                       *[F.when(exists, vals[f]).alias(f) for f in FIELDS])
