"""Selecting documents by a list of ids without moving their texts when the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def select_listed(docs: DataFrame, ids: DataFrame, listed: bool, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is, or is not, in ``ids``; a NULL id is never listed.

    Up to a million ids go to every task.  A longer list is joined by a shuffle.
    """
    ids = ids.select(doc_id).distinct().checkpoint()
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return docs.join(ids, doc_id, "left_semi" if listed else "left_anti").select(docs.columns)
