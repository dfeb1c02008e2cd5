"""Tests that the cost of a payment batch depends on the affected rows, not on the size of the log."""

from cardsift.operators import revisions
from cardsift.operators.cleaning import clean_payments
from cardsift.operators.history import HISTORY_COLUMNS, with_history
from cardsift.operators.revisions import IS_CHANGED, PaymentLog
from cardsift.sources.storage import materialize, scratch_scope
from cardsift.sources.tables import TXNS
from tests.comparison import assert_same_rows
from tests.made_up import to_dataframe, make_payment


def load(batch_id: int) -> list[dict]:
    """Build a daily batch with three payments for each of ten cardholders, plus one payment arriving two days late."""
    rows = [
        dict(
            user_id=i % 10,
            txn_day=3 + batch_id,
            mcc=i % 3,
            amount=f"${i + batch_id % 2}",
        )
        for i in range(30)
    ]
    rows.append(dict(user_id=0, txn_day=1 + batch_id, mcc=0, amount="$1"))
    return [make_payment(100 * batch_id + i, **row) for i, row in enumerate(rows)]


def test_rows_read_do_not_grow_over_twenty_batches_with_late_payments(
    spark, tmp_path, monkeypatch
):
    payment_log = PaymentLog(str(tmp_path))
    original_read = revisions._read
    rows_read = [0] * 20

    def read_and_count(*args):
        rows_read[batch_id] += (df := original_read(*args)).count()
        return df

    monkeypatch.setattr(revisions, "_read", read_and_count)
    with scratch_scope(spark):
        for batch_id in range(20):
            affected = payment_log.admit(
                batch_id,
                clean_payments(to_dataframe(spark, TXNS, load(batch_id)).coalesce(1)),
            )
        revised = with_history(
            affected.payments, earlier_days=affected.earlier_days
        ).filter(IS_CHANGED)
        revised = revised.select("txn_id", *HISTORY_COLUMNS).toArrow()

    assert len(set(rows_read[5:])) == 1 and 0 < rows_read[-1] < 100
    rows = [row for i in range(20) for row in load(i)]
    full_history_df = with_history(clean_payments(to_dataframe(spark, TXNS, rows)))
    assert revised.num_rows == 31 + 3
    is_revised = full_history_df.txn_id.isin(revised[0].to_pylist())
    assert_same_rows(
        revised, full_history_df.select(*revised.column_names).filter(is_revised)
    )


def test_log_join_is_salted_when_broadcast_is_disabled(
    spark, as_if_huge, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        if "action" in df.columns:
            df.explain()
        return materialize(df)

    monkeypatch.setattr(revisions, "materialize", explain_and_materialize)
    for batch_id in range(2):
        skewed_payments = [make_payment(1_000 * batch_id + i) for i in range(200)]
        PaymentLog(str(tmp_path)).admit(
            batch_id, clean_payments(to_dataframe(spark, TXNS, skewed_payments))
        )
    (join_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    )
    assert "SortMergeJoin" in join_node and "_slice" in join_node
