"""The employee document index: bulk writes and deletes keyed by document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_FIELDS = ("empid", "age", "balance", "name", "gender", "hobby")


def apply_bulk(docs: DataFrame, ops: DataFrame) -> DataFrame:
    """Apply ``index`` (replace the whole document) and ``delete`` actions in order.

    Only the last action per document decides its final state, so the log is
    reduced with a partially aggregated ``max`` over ``(op_seq, ...)`` per id:
    a hot document with many operations collapses map-side.
    """
    last = (ops.where(F.col("action").isin("index", "delete"))
            .groupBy("doc_id")
            .agg(F.max(F.struct("op_seq", "action", *DOC_FIELDS)).alias("o"))
            .select("doc_id", *[F.col("o")[c].alias(c) for c in ("action", *DOC_FIELDS)]))
    untouched = docs.join(last.select("doc_id"), "doc_id", "left_anti")
    written = last.where(F.col("action") == "index").select("doc_id", *DOC_FIELDS)
    return untouched.select("doc_id", *DOC_FIELDS).unionByName(written)
