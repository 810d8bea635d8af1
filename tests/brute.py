"""Plain-Python versions of the jobs, for checking the Spark plans on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import pandas as pd

REQUIRED = [
    "PERIOD_BEGIN", "PERIOD_END", "PERIOD_DURATION", "REGION_TYPE", "REGION", "STATE", "STATE_CODE",
    "PROPERTY_TYPE", "MEDIAN_SALE_PRICE", "MEDIAN_LIST_PRICE", "MEDIAN_PPSF", "MEDIAN_LIST_PPSF",
    "HOMES_SOLD", "PENDING_SALES", "NEW_LISTINGS", "INVENTORY", "MONTHS_OF_SUPPLY", "MEDIAN_DOM",
    "AVG_SALE_TO_LIST", "SOLD_ABOVE_LIST", "OFF_MARKET_IN_TWO_WEEKS", "PARENT_METRO_REGION", "LAST_UPDATED",
]
DATES = {"PERIOD_BEGIN", "PERIOD_END"}
INTS = {"PERIOD_DURATION"}
TEXT = {"REGION_TYPE", "REGION", "STATE", "STATE_CODE", "PROPERTY_TYPE", "PARENT_METRO_REGION", "LAST_UPDATED"}
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def split_line(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader(io.StringIO(line), delimiter="\t", quotechar='"', doublequote=True,
                           strict=False)) if line else [""]


def header(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return [n[1:-1] if len(n) >= 2 and n.startswith('"') and n.endswith('"') else n for n in line.split("\t")]


def typed(name: str, raw):
    if raw is None or raw in ("", "NA", "NaN"):
        return None
    if name in TEXT:
        return raw
    if name in DATES:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return None
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return None
    if not PLAIN.match(raw):
        return None
    v = float(raw)
    if name in INTS:
        return int(v) if v == math.floor(v) and abs(v) < 2**31 else None
    return v


def parse_text(text: pd.DataFrame) -> tuple[list[tuple], dict]:
    """(rows, header report) of every file, as the parser is meant to read them."""
    rows, report = [], {}
    for name, lines in text.groupby("file_name"):
        lines = lines.sort_values("line_no")
        head = lines[lines.line_no == 1]
        names = header(head.line.iloc[0]) if len(head) else []
        missing = sorted(set(REQUIRED) - set(names))
        data = lines[lines.line_no > 1]
        report[name] = (len(names), missing, len(data), not missing)
        if missing:
            continue
        pos = {n: names.index(n) for n in REQUIRED}
        for line_no, line in zip(data.line_no, data.line):
            fields = split_line(line)
            rows.append((name, int(line_no),
                         *[typed(n, fields[pos[n]] if pos[n] < len(fields) else None) for n in REQUIRED]))
    return rows, report
