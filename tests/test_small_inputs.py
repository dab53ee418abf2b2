"""Rules on small hand-built rows with their expected results written out."""

from decimal import Decimal

from pyspark.sql import functions as F
from reconcilia.plans import payment, withholding


def test_accounts_without_bank_details_meet(spark):
    # Made-up accounts: 1% and the rest; 40% and the rest, which the target leaves blank.
    deposits = spark.createDataFrame(
        [("a", 1, "Partial %", None, "1%", "1"), ("a", 2, "Full", None, None, "2"),
         ("b", 3, "Partial %", None, "40", "1"), ("b", 4, "Full", None, None, "2")],
        "entity string, row_no long, deposit_type string, deposit_amount string, deposit_percent string, priority_no string")
    payments = spark.createDataFrame(
        [("a", 1, "Percentage", None, "1%", "1"), ("a", 2, "Percentage", None, "99%", "2"),
         ("b", 3, "Percentage", None, "40%", "1"), ("b", 4, None, None, None, "2")],
        "entity string, row_no long, paycheck_distribution string, paycheck_amount string, paycheck_percentage string, priority string")
    bank = {"routing_number": F.lit(None).cast("string"), "account_number": F.lit(None).cast("string")}
    src, tgt = payment.derived_accounts(deposits.withColumns(bank), payments.withColumns(bank))
    found = [{r["row_no"]: tuple(r)[1:] for r in df.select("row_no", *payment.PAYMENT_KEY).collect()} for df in (src, tgt)]
    assert found[0] == found[1]
    assert [found[0][i][-1] for i in (1, 2, 3, 4)] == [Decimal(1), Decimal(99), Decimal(40), Decimal(60)]


def test_values_of_another_type_than_their_rule(spark):
    cases = [("amount", "Yes", "false", False), ("amount", "Yes", "true", True), ("amount", "12.50", "1250", True),
             ("amount", None, "0", True), ("boolean", "2", "3", False), ("boolean", "2", "2.0", True),
             ("boolean", "Yes", "true", True), ("boolean", None, None, True), ("integer", "two", "2", False),
             ("integer", "2", "2", True), ("integer", None, "two", False)]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i long, rule string, s string, t string, same boolean")
    for rule in ("amount", "boolean", "integer"):
        same = withholding.typed_compare(rule, F.col("s"), F.col("t"), F.lit(None).cast("string"))[2]
        assert df.where(F.col("rule") == rule).where(~same.eqNullSafe(F.col("same"))).collect() == []
