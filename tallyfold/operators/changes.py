"""Change-log operators: validation, de-duplication and applying batches.

A change log holds INSERT, UPDATE and DELETE rows grouped in batches that
apply in ascending ``batch_id``.  Applying it does not loop over batches.
Every id's life is worked out with joins and aggregations:

* an id exists from the start (stored rows) or from the batch that inserts
  it (new ids are consecutive after the counter, in (batch_id, seq,
  change_id) order);
* it ends at the first DELETE batch at or after that point;
* its salary is set by the winner of the last UPDATE batch inside its life
  whose highest ``seq`` is not tied (a tie leaves that batch without effect).

Within a batch inserts go first, then updates, then deletes, so an update
in the deleting batch still applies and an insert's own batch may update or
delete it.  The work is a handful of shuffles on the id, each preceded by
partial aggregation, independent of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.tokens import ascii_upper, trim_spaces
from tallyfold.operators.keyed import max_key, resolve_updates
from tallyfold.operators.ordering import number_in_order, previous_in_group
from tallyfold.session import checkpoint_root

OPS = ("INSERT", "UPDATE", "DELETE")
TABLE_COLUMNS = ["id", "first_name", "last_name", "salary"]


def op_norm(op: str = "op"):
    """The op with U+0020 trimmed at both ends and ASCII letters upper-cased; NULL stays NULL."""
    return ascii_upper(trim_spaces(op))


def dedup_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per change id; re-delivered copies are identical, so any copy will do."""
    return changes.dropDuplicates([change_id])


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``op_norm`` and ``status`` (first failing rule) to de-duplicated changes.

    status is 'bad_op' unless op_norm is INSERT, UPDATE or DELETE; then
    'null_id' for an UPDATE or DELETE without id; then 'null_salary' for an
    INSERT or UPDATE without salary; otherwise 'ok'.
    """
    norm = op_norm("op")
    status = (
        F.when(norm.isNull() | ~norm.isin(*OPS), F.lit("bad_op"))
        .when(norm.isin("UPDATE", "DELETE") & F.col("id").isNull(), F.lit("null_id"))
        .when(norm.isin("INSERT", "UPDATE") & F.col("salary").isNull(), F.lit("null_salary"))
        .otherwise(F.lit("ok"))
    )
    return dedup_changes(changes).withColumn("op_norm", norm).withColumn("status", status)


def ok_changes(changes: DataFrame, *ops: str) -> DataFrame:
    """Validated changes with status 'ok' (and, if given, one of ``ops``)."""
    v = validate_changes(changes).filter(F.col("status") == "ok")
    return v.filter(F.col("op_norm").isin(*ops)) if ops else v


def change_counts_by_batch(changes: DataFrame) -> DataFrame:
    """Per batch: distinct changes, ok and rejected ones, deliveries and time span."""
    raw = changes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("received_at").alias("last_received_at"),
    )
    checked = validate_changes(changes).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("status") == "ok").alias("ok")
    )
    return checked.join(raw, "batch_id").select(
        "batch_id",
        "changes",
        "ok",
        (F.col("changes") - F.col("ok")).alias("rejected"),
        "deliveries",
        "first_changed_at",
        "last_received_at",
    )


def late_changes(changes: DataFrame, max_delay_us: int = 3_600_000_000) -> DataFrame:
    """Changes (each change id once) received more than ``max_delay_us`` after they were made."""
    # Timestamps may be stored without time zone; a difference needs none.
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    return dedup_changes(changes).withColumn("delay_us", delay).filter(F.col("delay_us") > max_delay_us)


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """The last ok UPDATE or DELETE per id, by batch_id, then seq, then change_id."""
    ok = ok_changes(changes, "UPDATE", "DELETE")
    best = ok.groupBy("id").agg(
        F.max(F.struct("batch_id", "seq", "change_id", "op_norm", "salary", "changed_at")).alias("b")
    )
    return best.select(
        "id",
        F.col("b.change_id").alias("change_id"),
        F.col("b.op_norm").alias("op_norm"),
        F.when(F.col("b.op_norm") == "DELETE", F.lit(None).cast("int")).otherwise(F.col("b.salary")).alias("salary"),
        F.col("b.changed_at").alias("changed_at"),
    )


def missing_key_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Ok updates and deletes whose id is not an id of ``table`` as given."""
    ok = ok_changes(changes, "UPDATE", "DELETE")
    return ok.join(table.select("id"), "id", "left_anti").select("change_id", "batch_id", "op_norm", "id")


@dataclass
class ChangeLogResult:
    """Outcome of applying a change log.

    ``table``: the final rows; ``quarantine``: rejected changes with a
    ``reason``; ``audit``: applied salary updates with old and new values
    (built on first use: it needs its own sort); ``last_id``: the id counter
    after the inserts.
    """

    table: DataFrame
    quarantine: DataFrame
    last_id: int
    build_audit: Callable[[], DataFrame]
    _audit: DataFrame | None = None

    @property
    def audit(self) -> DataFrame:
        if self._audit is None:
            self._audit = self.build_audit()
        return self._audit


def number_inserts(inserts: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """New rows with ids after ``last_id`` in (batch_id, seq, change_id) order."""
    numbered, total = number_in_order(
        inserts.select("batch_id", "seq", "change_id", "first_name", "last_name", "salary"),
        ["batch_id", "seq", "change_id"],
        out_col="id",
        start=last_id,
    )
    return numbered, last_id + total


@dataclass
class Lifecycle:
    """Every id's life under a change log.

    ``checked``: validated, de-duplicated changes; ``rows``: stored and
    inserted rows with ``born`` (NULL for stored rows, else the inserting
    batch); ``spans``: id, born, ``died`` (first deleting batch, NULL if
    alive); ``winners``: per (id, batch) update winner with ``tied``;
    ``effective``: the winners that changed an existing row; ``last_id``:
    the counter after the inserts.
    """

    checked: DataFrame
    rows: DataFrame
    spans: DataFrame
    winners: DataFrame
    effective: DataFrame
    last_id: int


def lifecycle(table: DataFrame, changes: DataFrame, last_id: int | None = None) -> Lifecycle:
    """Work out each id's birth, death and effective salary updates (see module notes)."""
    counter = max_key(table) if last_id is None else int(last_id)
    # The validated, de-duplicated log feeds every branch below; it is
    # checkpointed once so the de-duplication shuffle runs once.
    checkpoint_root(changes.sparkSession)
    checked = validate_changes(changes).checkpoint(eager=True)
    ok = checked.filter(F.col("status") == "ok")

    new_rows, new_last = number_inserts(ok.filter(F.col("op_norm") == "INSERT"), counter)
    rows = table.select(*TABLE_COLUMNS, F.lit(None).cast("long").alias("born")).unionByName(
        new_rows.select(*TABLE_COLUMNS, F.col("batch_id").alias("born"))
    )

    # First delete batch at or after each id's birth; deletes are first cut to
    # one row per (id, batch) so a hot id is cheap to join.
    dels = ok.filter(F.col("op_norm") == "DELETE").groupBy("id", "batch_id").agg(F.min("change_id").alias("_c"))
    life = rows.select("id", "born")
    first_delete = (
        dels.join(life, "id")
        .filter(F.col("born").isNull() | (F.col("batch_id") >= F.col("born")))
        .groupBy("id")
        .agg(F.min("batch_id").alias("died"))
    )
    # Deaths and winners feed the table, the quarantine and the audit, so they are
    # checkpointed (one row per deleted id, one per updated (id, batch)).
    spans = life.join(first_delete.checkpoint(eager=True), "id", "left")

    # Per (id, batch) update winner; effective when inside the id's life and not tied.
    upd = ok.filter(F.col("op_norm") == "UPDATE")
    winners = resolve_updates(upd, "id", ["salary"], ["seq"], "change_id", group=["batch_id"]).checkpoint(eager=True)
    inside = (F.col("born").isNull() | (F.col("batch_id") >= F.col("born"))) & (
        F.col("died").isNull() | (F.col("batch_id") <= F.col("died"))
    )
    effective = winners.join(spans, "id").filter(inside & ~F.col("tied"))
    return Lifecycle(checked, rows, spans, winners, effective, new_last)


def table_after(lc: Lifecycle) -> DataFrame:
    """The rows that are left once all batches are applied, with their last salary."""
    alive = lc.spans.filter(F.col("died").isNull()).select("id")
    last_update = lc.effective.groupBy("id").agg(F.max(F.struct("batch_id", "salary")).alias("_u"))
    return (
        lc.rows.join(alive, "id", "left_semi")
        .join(last_update, "id", "left")
        .select(
            "id",
            "first_name",
            "last_name",
            F.when(F.col("_u").isNotNull(), F.col("_u.salary")).otherwise(F.col("salary")).cast("int").alias("salary"),
        )
    )


def apply_change_log(table: DataFrame, changes: DataFrame, last_id: int | None = None) -> ChangeLogResult:
    """Apply all batches of ``changes`` to ``table`` in batch order (see module notes)."""
    lc = lifecycle(table, changes, last_id)
    quarantine = _quarantine(lc.checked, lc.spans, lc.winners)
    return ChangeLogResult(table_after(lc), quarantine, lc.last_id, lambda: salary_audit(lc))


def salary_audit(lc: Lifecycle) -> DataFrame:
    """id, batch_id, change_id, old_salary and new_salary of every update that took effect.

    The old value is the previous effective batch's, or the row's first salary.
    It comes from range-sorted data, not from a window per id, because one id
    may be updated in most batches.
    """
    previous = previous_in_group(
        lc.effective.select("id", "batch_id", "change_id", "salary"), "id", ["batch_id"], "salary", "_prev"
    )
    return previous.join(lc.rows.select("id", F.col("salary").alias("_first")), "id").select(
        "id",
        "batch_id",
        "change_id",
        F.coalesce(F.col("_prev"), F.col("_first")).cast("int").alias("old_salary"),
        F.col("salary").cast("int").alias("new_salary"),
    )


def _quarantine(checked: DataFrame, spans: DataFrame, winners: DataFrame) -> DataFrame:
    """Rejected changes with a reason: validation failures, missing keys, ties."""
    cols = ["change_id", "batch_id", "seq", "op", "op_norm", "id", "first_name", "last_name", "salary", "changed_at", "received_at"]
    invalid = checked.filter(F.col("status") != "ok").select(*cols, F.col("status").alias("reason"))
    targeted = checked.filter((F.col("status") == "ok") & F.col("op_norm").isin("UPDATE", "DELETE"))
    located = targeted.join(spans.withColumn("_known", F.lit(True)), "id", "left")
    alive = (
        F.col("_known").isNotNull()
        & (F.col("born").isNull() | (F.col("batch_id") >= F.col("born")))
        & (F.col("died").isNull() | (F.col("batch_id") <= F.col("died")))
    )
    missing = located.filter(~alive).select(*cols, F.lit("missing_key").alias("reason"))
    tied_groups = winners.filter("tied").select("id", "batch_id", F.col("seq").alias("_top"))
    tied = (
        targeted.filter(F.col("op_norm") == "UPDATE")
        .join(tied_groups, ["id", "batch_id"])
        .filter(F.col("seq") == F.col("_top"))
        .join(located.filter(alive).select("change_id"), "change_id", "left_semi")
        .select(*cols, F.lit("tie").alias("reason"))
    )
    return invalid.unionByName(missing).unionByName(tied)


def employee_history(table: DataFrame, changes: DataFrame, last_id: int | None = None) -> DataFrame:
    """Every version of every row under the change log (a slowly changing history).

    One row per (id, valid_from): the stored row (valid_from NULL), an
    inserted row (valid_from = its batch) and each effective salary update
    (valid_from = the updating batch).  valid_to is the batch of the next
    version of the id, else the batch that deleted it, else NULL while the
    version is current.  The next version is found on range-sorted data, not
    with a window per id.
    """
    lc = lifecycle(table, changes, last_id)
    names = lc.rows.select("id", "first_name", "last_name", F.col("salary").alias("_first"), "born")
    first = names.select("id", F.col("born").alias("valid_from"), F.col("_first").alias("salary"), F.lit(0).alias("_rank"))
    later = lc.effective.select("id", F.col("batch_id").alias("valid_from"), "salary", F.lit(-1).alias("_rank"))
    # Descending time; within one batch the update (rank -1) follows the insert.
    versions = first.unionByName(later).withColumn(
        "_desc", -F.coalesce(F.col("valid_from"), F.lit(-(1 << 62)))
    )
    # The previous row in descending order is the next version in time.
    nxt = previous_in_group(versions, "id", ["_desc", "_rank"], "valid_from", "_next")
    return (
        nxt.join(names.drop("_first", "born"), "id")
        .join(lc.spans.select("id", "died"), "id")
        .select(
            "id",
            "first_name",
            "last_name",
            F.col("salary").cast("int").alias("salary"),
            "valid_from",
            F.coalesce(F.col("_next"), F.col("died")).alias("valid_to"),
            (F.col("_next").isNull() & F.col("died").isNull()).alias("is_current"),
        )
    )
