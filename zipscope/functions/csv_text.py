"""CSV text built with column expressions, for tables that travel inside text.

A summary table goes into a model prompt as CSV text.  These expressions
render one line per row on the executors; a market's lines are then joined
in order by one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import col_of, plain_decimal_text


def csv_field(c: Column | str) -> Column:
    """A text field, double-quoted with quotes doubled when it holds a comma,
    a quote or a line break; NULL becomes the empty field."""
    c = col_of(c)
    needs = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def csv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """One CSV line (without its newline) for the given columns of ``df``.

    Whole-number columns print as integers and doubles as plain decimals.
    ``concat`` is used rather than ``concat_ws`` since the latter drops
    NULL fields instead of leaving them empty.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = []
    for i, name in enumerate(columns):
        t = types[name]
        if isinstance(t, T.DoubleType):
            text = plain_decimal_text(name)
        elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            text = F.col(name).cast("string")
        else:
            text = F.col(name).cast("string")
        if i:
            parts.append(F.lit(","))
        parts.append(csv_field(text))
    return F.concat(*parts)


def csv_table_text(df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                   keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` group: the row count and the CSV table text, header first.

    Every line ends in a newline.  Lines are gathered per group and sorted
    by ``order`` there; a group is one market's summary, one line per ZIP.
    """
    header = ",".join(columns) + "\n"
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    lines = df.select(*keys, F.struct(sort_key.alias("k"), csv_line(df, columns).alias("line")).alias("_l"))
    agg = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("zip_count"),
                                   F.array_sort(F.collect_list("_l")).alias("_ls"))
    body = F.array_join(F.transform("_ls", lambda x: F.concat(x["line"], F.lit("\n"))), "")
    return agg.select(*keys, "zip_count", F.concat(F.lit(header), body).alias("text"))


def summary_order() -> list[Column]:
    """Sort keys giving the summary's order: change descending, NULLs last, then zip."""
    pct = F.col("pct_change")
    return [pct.isNull(), -pct, F.col("zip"), F.coalesce(F.col("REGION"), F.lit(""))]
