"""Causal chains of messages: the first message of every message's trace.

The parent of a message is the message that started the transaction which sent
it.  Roots are found by pointer jumping: every round, each unfinished message
replaces its ancestor pointer by that ancestor's pointer, doubling the distance
covered, so a chain of length D needs about log2(D) rounds, each one join.
Messages caught in a cycle (possible only in damaged data) are detected because
they never finish; the cycle members they reach become roots of a second pass.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_parents(messages: DataFrame) -> DataFrame:
    """(msg_id, parent): the smallest message received by the transaction that sent it."""
    msgs = messages.select("msg_id", "in_tx_id", "out_tx_id").dropDuplicates(["msg_id"])
    starters = msgs.filter(F.col("in_tx_id").isNotNull()).select(
        F.col("in_tx_id").alias("out_tx_id"), F.col("msg_id").alias("p"))
    return msgs.select("msg_id", "out_tx_id").join(starters, "out_tx_id", "left") \
        .groupBy("msg_id").agg(F.min("p").alias("parent"))


def _initial(parents: DataFrame) -> DataFrame:
    root = F.col("parent").isNull()
    return parents.select("msg_id", F.coalesce("parent", "msg_id").alias("root"),
                          F.when(root, 0).otherwise(1).cast("long").alias("depth"), root.alias("final"))


def _jump(state: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pointer jumping until every row is final or only cycle-bound rows remain.

    On a chain without cycles every round finishes at least one row (the one
    closest to its root), so a round that finishes nothing while every pending
    row has jumped further than there are pending rows means the rest lead into
    cycles.  All pending rows carry the same depth, a power of two.
    """
    previous = None
    while True:
        pending = state.filter(~F.col("final"))
        stats = pending.agg(F.count(F.lit(1)).alias("n"), F.min("depth").alias("d")).first()
        if stats["n"] == 0 or (stats["n"] == previous and stats["d"] > stats["n"]):
            return state
        previous = stats["n"]
        ahead = state.select(F.col("msg_id").alias("root"), F.col("root").alias("next_root"),
                             F.col("depth").alias("next_depth"), F.col("final").alias("next_final"))
        stepped = pending.join(ahead, "root").select(
            "msg_id", F.col("next_root").alias("root"), (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_final").alias("final"))
        state = materialize(state.filter(F.col("final")).unionByName(stepped))


def trace_roots(messages: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(msg_id, root_msg_id, depth) for every distinct message.

    ``materialize`` persists each round (a checkpoint to the shared folder) so
    the lineage stays one round deep.
    """
    parents = materialize(message_parents(messages))
    state = _jump(materialize(_initial(parents)), materialize)
    stuck = state.filter(~F.col("final"))
    if not stuck.isEmpty():
        # Every stuck row has jumped further than the number of stuck rows, so its
        # pointer lies on the cycle its walk enters; all rows jumped the same
        # distance, so together the pointers cover every cycle member.
        on_cycle = stuck.select(F.col("root").alias("msg_id")).distinct().withColumn("cyc", F.lit(True))
        sub = parents.join(stuck.select("msg_id"), "msg_id", "left_semi").join(on_cycle, "msg_id", "left") \
            .select("msg_id", F.when(F.col("cyc"), F.lit(None)).otherwise(F.col("parent")).alias("parent"))
        state = state.filter(F.col("final")).unionByName(_jump(materialize(_initial(sub)), materialize))
    return state.select("msg_id", F.col("root").alias("root_msg_id"), F.col("depth").cast("int"))
