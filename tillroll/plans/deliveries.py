"""Load batches in arrival order, handling out-of-order, empty and duplicate deliveries."""

from pyspark.sql import DataFrame

from tillroll.plans import ledger
from tillroll.plans.load import FULL_LOAD, LoadPlan, apply_batch, stage_batches
from tillroll.plans.running_tables import control_totals
from tillroll.runtime import create_local_dataframe
from tillroll.sources.store import Store
from tillroll.tables import TOTALS

_APPENDED_ROW_COUNTS = ("history_rows", "audit_rows")
OUTCOME_COLUMNS = {
    "delivery_id": "bigint",
    "batch_id": "bigint",
    "status": "string",
    **dict.fromkeys((*_APPENDED_ROW_COUNTS, "keys_after", "quantity_after"), "bigint"),
}


def load_deliveries(
    store: Store, deliveries: DataFrame, lines: DataFrame, plan: LoadPlan = FULL_LOAD
) -> DataFrame:
    """Apply the batches in ``lines`` in arrival order and return the outcome of each delivery.

    ``deliveries`` is a control table with one row per batch delivery, so it is collected to the driver.
    """
    delivery_rows = (
        deliveries.orderBy("received_at", "delivery_id")
        .select("delivery_id", "batch_id")
        .collect()
    )
    staged = stage_batches(
        store,
        lines.filter(lines["batch_id"].isin({row.batch_id for row in delivery_rows})),
        plan,
    )

    total_exprs = control_totals()

    def compute_control_totals() -> dict[str, int]:
        return (
            store.read(TOTALS)
            .select(*(expr.alias(name) for name, expr in total_exprs.items()))
            .first()
            .asDict()
        )

    outcomes, totals = [], compute_control_totals()
    for delivery in delivery_rows:
        report = apply_batch(store, staged, delivery.batch_id)
        if total_exprs.keys() <= report.counts.keys():
            totals = {name: report.counts[name] for name in total_exprs}
        elif report.status == ledger.APPLIED:
            totals = compute_control_totals()
        appended_counts = {name: report.counts[name] for name in _APPENDED_ROW_COUNTS}
        outcomes.append(
            {**delivery.asDict(), "status": report.status, **appended_counts, **totals}
        )
    return create_local_dataframe(store.spark, OUTCOME_COLUMNS, outcomes)
