"""Column lists and schemas shared by every job.

The tracker publishes many more columns than the jobs use.  The market table,
its CSV extract and every tracker-shaped output keep exactly the 23 columns
below, in this order, with these Spark types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 tracker columns the jobs keep, in output order, with their types.
TRACKER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("PERIOD_BEGIN", T.DateType()),
    ("PERIOD_END", T.DateType()),
    ("PERIOD_DURATION", T.IntegerType()),
    ("REGION_TYPE", T.StringType()),
    ("REGION", T.StringType()),
    ("STATE", T.StringType()),
    ("STATE_CODE", T.StringType()),
    ("PROPERTY_TYPE", T.StringType()),
    ("MEDIAN_SALE_PRICE", T.DoubleType()),
    ("MEDIAN_LIST_PRICE", T.DoubleType()),
    ("MEDIAN_PPSF", T.DoubleType()),
    ("MEDIAN_LIST_PPSF", T.DoubleType()),
    ("HOMES_SOLD", T.DoubleType()),
    ("PENDING_SALES", T.DoubleType()),
    ("NEW_LISTINGS", T.DoubleType()),
    ("INVENTORY", T.DoubleType()),
    ("MONTHS_OF_SUPPLY", T.DoubleType()),
    ("MEDIAN_DOM", T.DoubleType()),
    ("AVG_SALE_TO_LIST", T.DoubleType()),
    ("SOLD_ABOVE_LIST", T.DoubleType()),
    ("OFF_MARKET_IN_TWO_WEEKS", T.DoubleType()),
    ("PARENT_METRO_REGION", T.StringType()),
    ("LAST_UPDATED", T.StringType()),
]

TRACKER_NAMES: list[str] = [name for name, _ in TRACKER_COLUMNS]
DOUBLE_COLUMNS: list[str] = [n for n, t in TRACKER_COLUMNS if isinstance(t, T.DoubleType)]
DATE_COLUMNS: list[str] = [n for n, t in TRACKER_COLUMNS if isinstance(t, T.DateType)]
INT_COLUMNS: list[str] = [n for n, t in TRACKER_COLUMNS if isinstance(t, T.IntegerType)]
STRING_COLUMNS: list[str] = [n for n, t in TRACKER_COLUMNS if isinstance(t, T.StringType)]

TRACKER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACKER_COLUMNS])

# The five columns the summaries read from each window row.
WINDOW_COLUMNS: list[str] = [
    "REGION", "PERIOD_BEGIN", "MEDIAN_SALE_PRICE", "HOMES_SOLD", "INVENTORY",
]

SUMMARY_COLUMNS: list[str] = [
    "zip", "months", "start_price", "end_price", "pct_change",
    "avg_homes_sold", "avg_inventory",
]

INSIGHT_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("generated_at", T.TimestampType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("insights", T.StringType(), True),
    T.StructField("market", T.StringType(), True),
])

# Defaults of the single-market jobs: one state, one metro word, one
# property type and a window of the newest 12 rows per ZIP.
DEFAULT_STATE = "FL"
DEFAULT_WORD = "Miami"
DEFAULT_PROPERTY_TYPE = "All Residential"
DEFAULT_WINDOW = 12
DEFAULT_MODEL = "llama3.1:8b"
