"""Line rules: validation, de-duplication and the two cleaning rules.

The exports repeat lines (double exports, and re-deliveries with a later load
time), write the purchase day in several spellings and carry lines without a
customer.  ``valid_lines`` applies the rules every line-level job shares; the
cleaning rules then keep lines inside fixed or percentile limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.functions.dates import parse_day
from shopcast.functions.frames import attach_group_values

LINE_KEY = (
    "contact_id",
    "order_id",
    "product_id",
    "purchase_date",
    "quantity",
    "sales_amount",
    "channel",
)


def with_purchase_day(raw: DataFrame, out: str = "purchase_day") -> DataFrame:
    """Add the typed purchase day next to the text one; unreadable text is null."""
    return raw.withColumn(out, parse_day("purchase_date"))


def valid_lines(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct lines with a customer and a readable day.

    ``purchase_date`` becomes a date.  Rows that repeat in every column but the
    load time count once; the load time is dropped.  The lines are dealt out by
    order, which spreads even a dominant customer: de-duplication and the
    totals of orders then share one shuffle.

    ``distinct=False`` skips that shuffle for callers whose results cannot
    change when a line repeats exactly (minimum and maximum days, distinct
    counts); the validation filter still applies.
    """
    others = [c for c in LINE_KEY if c != "purchase_date"]
    # A filter on a column that explode makes stays above it; on a plain expression Spark would read each day twice.
    typed = raw.select(*others, F.explode(F.array(parse_day("purchase_date"))).alias("purchase_date")).select(*LINE_KEY)
    valid = typed.where(F.col("contact_id").isNotNull() & F.col("purchase_date").isNotNull())
    return valid.repartition("contact_id", "order_id").dropDuplicates(list(LINE_KEY)) if distinct else valid


def clean_fixed(lines: DataFrame, max_quantity: float = 50, max_amount: float = 3000) -> DataFrame:
    """Keep 0 < quantity <= max_quantity and sales_amount < max_amount; nulls fail."""
    return lines.where(
        (F.col("quantity") > 0)
        & (F.col("quantity") <= max_quantity)
        & (F.col("sales_amount") < max_amount)
    )


#: Cells that one unit of a value's logarithm, and then the span of one such cell, are cut into.
COARSE, FINE = 256, 4096


def quantile_row(df: DataFrame, specs: Sequence[tuple[str, float, str]], by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles as one row (per ``by`` group).

    ``specs`` holds (column, probability, output name).  Each value is
    interpolated at position p * (n - 1) between order statistics, the rule of
    NumPy and DuckDB's ``quantile_cont``.

    The rows are read once, to count each distinct value.  Then the counts are
    added up in cells of growing values: first by the value's logarithm, then,
    where a wanted rank falls, by equal parts of that cell.  Only the values of
    the last cells are sorted, so no task holds a whole column, and the plan
    stays lazy.
    """
    by = list(by)
    columns = list(dict.fromkeys(c for c, _, _ in specs))
    column = [*by, "_i"]
    values = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(columns)])
    size = F.signum("_x") * F.log1p(F.abs("_x")) * COARSE
    counts = (
        df.select(*by, F.inline(values))
        .where(F.col("_x").isNotNull())
        .groupBy(*column, "_x")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_coarse", F.floor(F.nanvl(size, F.lit(float("inf")))))
    )
    ranks = [(F.col("_i") == columns.index(c), F.lit(p) * (F.col("_total") - 1)) for c, p, _ in specs]

    def with_wanted_rank(cells: DataFrame) -> DataFrame:
        first, end = F.col("_before"), F.col("_before") + F.col("_n")
        wanted = [mine & (first <= F.floor(at) + 1) & (end > F.floor(at)) for mine, at in ranks]
        return cells.where(reduce(Column.__or__, wanted)).drop("_n")

    whole = Window.partitionBy(*column)
    coarse = with_wanted_rank(
        counts.groupBy(*column, "_coarse")
        .agg(F.sum("_n").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
        .withColumns({"_total": F.sum("_n").over(whole), "_before": F.sum("_n").over(whole.orderBy("_coarse")) - F.col("_n")})
    )
    part = F.try_divide(F.col("_x") - F.col("_low"), F.col("_high") - F.col("_low")) * FINE
    near = _in_cells(counts, coarse, [*column, "_coarse"]).withColumn("_fine", F.floor(F.nanvl(F.coalesce(part, F.lit(0.0)), F.lit(0.0))))
    cell = [*column, "_coarse", "_total", "_before"]
    fine = near.groupBy(*cell, "_fine").agg(F.sum("_n").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*cell).orderBy("_fine")) - F.col("_n")
    fine = with_wanted_rank(fine.withColumn("_before", F.col("_before") + earlier)).drop("_total")
    nearest = _in_cells(near.drop("_before"), fine, [*column, "_coarse", "_fine"])
    up_to = F.sum("_n").over(Window.partitionBy(*column, "_coarse", "_fine").orderBy("_x"))
    ranked = nearest.withColumn("_end", F.col("_before") + up_to)
    picks, outs = [], []
    for i, ((mine, at), (_, _, name)) in enumerate(zip(ranks, specs)):
        # Order statistic k (from 0) is the smallest value whose count of
        # values up to and including it exceeds k.
        picks += [
            F.min(F.when(mine & (F.col("_end") > F.floor(at)), F.col("_x"))).alias(f"_v0_{i}"),
            F.min(F.when(mine & (F.col("_end") > F.floor(at) + 1), F.col("_x"))).alias(f"_v1_{i}"),
            F.max(F.when(mine, at - F.floor(at))).alias(f"_f{i}"),
        ]
        v0, v1 = F.col(f"_v0_{i}"), F.coalesce(F.col(f"_v1_{i}"), F.col(f"_v0_{i}"))
        outs.append((v0 + F.col(f"_f{i}") * (v1 - v0)).alias(name))
    return ranked.groupBy(*by).agg(*picks).select(*by, *outs)


def _in_cells(counts: DataFrame, cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """The counted values in the given few cells, with the cells' other columns.

    Null-safe equality adds no filter to the counts, so Spark counts only once.
    """
    cells = cells.withColumnsRenamed({k: f"{k}_of_cell" for k in key})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_of_cell")) for k in key])
    return counts.join(F.broadcast(cells), same).drop(*[f"{k}_of_cell" for k in key])


def clean_percentile(
    lines: DataFrame,
    amount_p: float = 0.99995,
    quantity_p: float = 0.9999,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep 0 < sales_amount <= its amount_p quantile and quantity <= its quantity_p quantile.

    Both cut-offs come from all non-null values before filtering (per ``by``
    group when given).  The cut-offs are a one-row (or one-row-per-group)
    aggregate joined back, so the plan stays lazy and the join is a broadcast.
    The limits are one condition that Spark cannot move below the join: the
    lines are read and de-duplicated once for the cut-offs and the result.
    """
    return mark_inside_percentiles(lines, amount_p, quantity_p, by).where("is_inside").drop("is_inside")


def mark_inside_percentiles(
    lines: DataFrame, amount_p: float = 0.99995, quantity_p: float = 0.9999, by: Sequence[str] = ()
) -> DataFrame:
    """All lines, with ``is_inside`` true for those that ``clean_percentile`` keeps."""
    cuts = quantile_row(
        lines,
        [("sales_amount", amount_p, "_amount_cut"), ("quantity", quantity_p, "_quantity_cut")],
        by,
    )
    inside = (
        (F.col("sales_amount") > 0)
        & (F.col("sales_amount").cast("double") <= F.col("_amount_cut"))
        & (F.col("quantity") <= F.col("_quantity_cut"))
    )
    joined = attach_group_values(lines, cuts, by)
    return joined.withColumn("is_inside", F.coalesce(inside, F.lit(False))).drop("_amount_cut", "_quantity_cut")


def below_quantile(df: DataFrame, col: str, p: float = 0.75) -> DataFrame:
    """Keep rows whose ``col`` lies strictly below its p quantile; nulls are dropped."""
    cut = quantile_row(df, [(col, p, "_cut")])
    return (
        attach_group_values(df, cut)
        .where(F.col(col).cast("double") < F.col("_cut"))
        .drop("_cut")
    )


def date_between(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows with ``col`` between two ISO days, both ends included."""
    return df.where(F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def sales_points(cleaned: DataFrame) -> DataFrame:
    """Day, amount and product of each line: the rows behind sales scatter plots."""
    return cleaned.select("purchase_date", "sales_amount", "product_id")
