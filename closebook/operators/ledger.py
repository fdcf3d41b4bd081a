"""General-ledger expense: the department tree, S&M expense and posting-quality reports.

The department tree is resolved once into an ancestor closure ``(department_id,
ancestor_id, steps)`` by repeated one-step joins against the (small) department table,
checkpointing each step to the shared folder so lineage never grows with the tree's
depth. Ledger lines are reduced to one row per ``line_id`` on a pruned projection
(the repeated copies are identical), aggregated per period and department before any
join, and only then combined with the closure, so the large table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.session import cut_lineage

MONEY_SUM = "decimal(28,2)"
SM_GROUPS = ("Sales", "Marketing")


def _nodes(departments: DataFrame) -> DataFrame:
    """Departments with the parent kept only when it exists (a missing parent makes a root)."""
    ids = departments.select(F.col("department_id").alias("parent_id"))
    parents = departments.join(ids, "parent_id", "left_semi").select(
        "department_id", F.col("parent_id").alias("valid_parent"))
    return departments.select("department_id", "function_group").join(parents, "department_id", "left")


def department_closure(departments: DataFrame) -> DataFrame:
    """``(department_id, ancestor_id, steps, ancestor_group)`` for every ancestor, self included."""
    nodes = _nodes(departments)
    frontier = nodes.select("department_id", F.col("department_id").alias("ancestor_id"), F.lit(0).alias("steps"))
    frontier = cut_lineage(frontier)
    levels = [frontier]
    while True:
        step = frontier.join(nodes.select(F.col("department_id").alias("ancestor_id"), "valid_parent"),
                             "ancestor_id").where(F.col("valid_parent").isNotNull())
        frontier = cut_lineage(step.select("department_id", F.col("valid_parent").alias("ancestor_id"),
                                           (F.col("steps") + 1).alias("steps")))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    closure = levels[0]
    for level in levels[1:]:
        closure = closure.unionByName(level)
    groups = nodes.select(F.col("department_id").alias("ancestor_id"), F.col("function_group").alias("ancestor_group"))
    return closure.join(groups, "ancestor_id")


def department_rollup(closure: DataFrame) -> DataFrame:
    """Each department's root, depth and nearest non-null function group up the tree."""
    grouped = F.when(F.col("ancestor_group").isNotNull(), F.struct("steps", "ancestor_group"))
    return closure.groupBy("department_id").agg(
        F.max_by("ancestor_id", "steps").alias("root_id"),
        F.max("steps").cast("int").alias("depth"),
        F.min(grouped).getField("ancestor_group").alias("effective_function_group"),
    )


def posted_lines(ledger: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Posting lines only (false or null excluded), one row per ``line_id``."""
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return ledger.where(F.col("is_posting") == F.lit(True)).select(*cols).dropDuplicates(["line_id"])


def sm_expense(ledger: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly Sales and Marketing expense by each department's inherited function group."""
    groups = department_rollup(department_closure(departments)).select("department_id", "effective_function_group")
    lines = posted_lines(ledger, ("posting_period", "department_id", "amount"))
    per_dept = lines.groupBy("posting_period", "department_id").agg(F.sum("amount").alias("amount"))
    joined = per_dept.join(groups, "department_id", "left")
    fg = F.col("effective_function_group")

    def total(group: str):
        return F.coalesce(F.sum(F.when(fg == group, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    out = joined.groupBy(F.col("posting_period").alias("period")).agg(
        total("Sales").alias("sales_expense"), total("Marketing").alias("marketing_expense"))
    return out.withColumn("sm_expense", (F.col("sales_expense") + F.col("marketing_expense")).cast("decimal(29,2)"))


def department_expense_rollup(ledger: DataFrame, departments: DataFrame) -> DataFrame:
    """Monthly expense per department, own lines and including every descendant."""
    closure = department_closure(departments).select("department_id", "ancestor_id")
    lines = posted_lines(ledger, ("posting_period", "department_id", "amount"))
    own = lines.groupBy("posting_period", "department_id").agg(F.sum("amount").alias("own"))
    own = own.join(departments.select("department_id"), "department_id", "left_semi")
    spread = own.join(closure, "department_id")
    rolled = spread.groupBy("posting_period", F.col("ancestor_id").alias("department_id")).agg(
        F.sum("own").cast(MONEY_SUM).alias("rollup_amount"))
    out = rolled.join(own, ["posting_period", "department_id"], "left")
    return out.select(
        F.col("posting_period").alias("period"), "department_id",
        F.coalesce("own", F.lit(0)).cast(MONEY_SUM).alias("own_amount"), "rollup_amount",
    )


def late_ledger_postings(ledger: DataFrame) -> DataFrame:
    """Per accounting period: lines posted later than their posting date's month."""
    lines = posted_lines(ledger, ("posting_period", "posting_date", "amount"))
    late = F.col("posting_period") > F.trunc("posting_date", "MM")
    agg = lines.groupBy(F.col("posting_period").alias("period")).agg(
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("amount"))).cast(MONEY_SUM).alias("late_amount"),
        F.count(F.lit(1)).alias("all_lines"),
    )
    return agg.where(F.col("late_lines") > 0).select(
        "period", "late_lines", "late_amount", (F.col("late_lines") / F.col("all_lines")).alias("late_share"))


def ledger_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Line ids found on more than one row, and whether the copies are identical."""
    return ledger.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(F.struct(*ledger.columns)) == 1).alias("identical"),
    ).where(F.col("copies") > 1)
