"""A new assignment file against the portfolio in use: what to add, withdraw and update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions import money as mn
from outreach.functions import text as tx
from outreach.operators.ordering import with_file_position
from outreach.plans.intake import N_FIELDS, current_accounts_from, raw_field, repair_assignment
from outreach.plans.portfolio import one_row_per_account, read_portfolio
from outreach.sources.delimited import scan_delimited, write_delimited

#: What is compared, in the order in which differences are listed.
COMPARED: tuple[str, ...] = ("debtor", "gross", "origin")
CHANGES: tuple[str, ...] = ("new", "withdrawn", "changed")


def read_assignment_files(spark: SparkSession, path: str) -> DataFrame:
    """The repaired rows of an assignment as it arrives: headed text separated by `;`.

    A line whose tail collapsed on export has fewer fields than the header; what it lacks is NULL until the
    repair spreads the collapsed cell. Rows are numbered by file name and place in the file.
    """
    rows = scan_delimited(spark, path, [raw_field(n) for n in range(1, N_FIELDS + 1)])
    return repair_assignment(with_file_position(rows, "source_row"))


def _filled(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def assignment_changes(assigned: DataFrame, portfolio: DataFrame) -> DataFrame:
    """One row per account of the current assignment or the portfolio, with both sides' values.

    `change` is new, withdrawn, changed or same; `differs` names the values that changed.
    """
    new = assigned.where(F.col("account") != "").select(
        "account", _filled(F.col("debtor")).alias("new_debtor"), _filled(F.col("origin")).alias("new_origin"),
        F.col("gross").alias("new_gross"), F.lit(True).alias("__new"))
    accounts = one_row_per_account(portfolio, tx.intake_id("cuenta")).where(F.col("acct") != "")
    old = accounts.select(
        F.col("acct").alias("account"), _filled(tx.intake_id("identificacion")).alias("old_debtor"),
        _filled(F.upper(F.trim("origen"))).alias("old_origin"),
        mn.parse_amount("Mod_init_cta").cast("decimal(18,2)").alias("old_gross"), F.lit(True).alias("__old"))
    both = F.col("__old").isNotNull() & F.col("__new").isNotNull()
    differs = F.array_compact(F.array(*(
        F.when(both & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in COMPARED)))
    change = (F.when(F.col("__old").isNull(), "new").when(F.col("__new").isNull(), "withdrawn")
              .when(F.size("differs") > 0, "changed").otherwise("same"))
    joined = old.join(new, "account", "full").withColumn("differs", differs)
    return joined.select("account", change.alias("change"), "differs", "old_debtor", "new_debtor", "old_origin", "new_origin",
                         "old_gross", "new_gross")


def write_changes(changes: DataFrame, out_root: str, parts: int = 4) -> None:
    """The accounts to add, to withdraw and to update as `;` files, one folder for each; a rerun replaces them."""
    listed = changes.withColumn("differs", F.concat_ws(",", "differs"))
    for change in CHANGES:
        write_delimited(listed.where(F.col("change") == change).drop("change"), f"{out_root.rstrip('/')}/{change}", parts, ["account"],
                        sep=";", label=change)


def assignment_reconcile(spark: SparkSession, base: str, assignment_files: str, out_root: str | None = None) -> DataFrame:
    """Compare the assignment in `assignment_files` with the portfolio below `base`; with `out_root`, write the changes."""
    assigned = current_accounts_from(read_assignment_files(spark, assignment_files))
    changes = assignment_changes(assigned, read_portfolio(spark, base))
    if out_root is not None:
        changes = changes.checkpoint()
        write_changes(changes, out_root)
    return changes
