"""Market commentary: prompts built from summaries, batch text generation, log rows.

Prompts are one row per market, built with column expressions.  Generation
is ``mapInPandas``: each task opens one client from a caller-supplied
factory and sends each of its prompts once.  Replies are written to a table
before anything else reads them, so a retried stage never calls the model
twice for a market whose reply is already stored, and the log is appended
only from stored replies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.sources.files import read_or_empty

# What is asked of the model.  The values, in order: rows per ZIP, ZIP codes,
# metro word, property type, summary table.
PROMPT_TEMPLATE = (
    "Metro area: %3$s\nHomes: %4$s\nZIP codes covered: %2$d\nMonths looked at per ZIP code: up to %1$d\n\n"
    "%5$s\n"
    "What stands out in this table? List 3 to 4 concise findings, each on a line of its own after a "
    "dash, and name the ZIP codes behind every one."
)

REPLY_SCHEMA = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("insights", T.StringType()),
    T.StructField("error", T.StringType()),
])


def prompts(tables: DataFrame, keys: list[str]) -> DataFrame:
    """One prompt per market with a non-empty summary.

    ``tables`` has keys, zip_count, text (the CSV table) and the market's
    metro_word, property_type and window_rows.
    """
    prompt = F.format_string(PROMPT_TEMPLATE, F.col("window_rows"), F.col("zip_count"),
                             F.col("metro_word"), F.col("property_type"), F.col("text"))
    return tables.filter(F.col("zip_count") > 0).select(*keys, "zip_count", prompt.alias("prompt"))


class TextClient(Protocol):
    """Anything that turns one prompt into one reply for a named model."""

    def generate(self, model: str, prompt: str) -> str: ...


class ChatHttpClient:
    """A client for a chat endpoint that takes one user message and returns JSON.

    It posts ``{"model", "messages": [{"role": "user", ...}], "stream": false}``
    to ``<host>/api/chat`` and reads ``message.content``.  Nothing is retried.
    """

    def __init__(self, host: str, timeout: float = 300.0):
        self.url = host.rstrip("/") + "/api/chat"
        self.timeout = timeout

    def generate(self, model: str, prompt: str) -> str:
        import json
        import urllib.request

        body = json.dumps({"model": model, "stream": False,
                           "messages": [{"role": "user", "content": prompt}]}).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        if "error" in reply:
            raise RuntimeError(f"model error: {reply['error']}")
        self.answered_by = reply.get("model", model)
        return reply["message"]["content"]


class TableDigestClient:
    """An offline stand-in for a text model: it reads the CSV table in the
    prompt and writes four findings naming ZIP codes.

    It needs no server, so batch runs and tests work where no model is
    reachable; the findings are plain facts from the table (highest and
    lowest price change, most sales, most inventory).
    """

    answered_by = "table-digest"

    def generate(self, model: str, prompt: str) -> str:
        rows = _table_rows(prompt)
        if not rows:
            raise ValueError("the prompt holds no summary rows")
        priced = [r for r in rows if r["pct_change"] is not None]
        out = []
        if priced:
            up = max(priced, key=lambda r: (r["pct_change"], r["zip"]))
            down = min(priced, key=lambda r: (r["pct_change"], r["zip"]))
            out.append(f"- ZIP {up['zip']} had the highest price change, {up['pct_change']}% over its window.")
            out.append(f"- ZIP {down['zip']} had the lowest price change, {down['pct_change']}% over its window.")
        sold = [r for r in rows if r["avg_homes_sold"] is not None]
        if sold:
            top = max(sold, key=lambda r: (r["avg_homes_sold"], r["zip"]))
            out.append(f"- ZIP {top['zip']} sold the most homes, {top['avg_homes_sold']} a month on average.")
        inv = [r for r in rows if r["avg_inventory"] is not None]
        if inv:
            top = max(inv, key=lambda r: (r["avg_inventory"], r["zip"]))
            out.append(f"- ZIP {top['zip']} held the most inventory, {top['avg_inventory']} homes on average.")
        while len(out) < 3:
            out.append(f"- {len(rows)} ZIP codes were summarised, starting with {rows[0]['zip']}.")
        return "\n".join(out)


def _num(text: str) -> float | None:
    return float(text) if text not in ("", None) else None


def _table_rows(prompt: str) -> list[dict]:
    """The rows of the summary table embedded in a prompt."""
    import csv
    import io

    start = prompt.find("zip,months,")
    if start < 0:
        return []
    end = prompt.find("\n\n", start)
    reader = csv.DictReader(io.StringIO(prompt[start:end if end > 0 else None]))
    rows = []
    for r in reader:
        if not r.get("zip") and not r.get("months"):
            continue
        rows.append({"zip": r["zip"], "pct_change": _num(r["pct_change"]),
                     "avg_homes_sold": _num(r["avg_homes_sold"]), "avg_inventory": _num(r["avg_inventory"])})
    return rows


def generate(prompt_rows: DataFrame, model: str, client_factory: Callable[[], TextClient],
             key: str = "market", at_once: int = 8) -> DataFrame:
    """Send every prompt once and return (key, model, insights, error) per prompt.

    A failed call gives a NULL reply and the error text; the caller decides
    whether that fails the job.  The factory is called once per task, on the
    executor, so a client holding a connection is never pickled.  Prompts are
    spread over ``at_once`` tasks, which is how many calls run side by side.
    A task that is run again sends its prompts again.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            replies, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    text = client.generate(model, prompt)
                    if text is None:
                        raise ValueError("empty reply")
                    replies.append(text)
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"market": batch[key], "model": model,
                                "insights": replies, "error": errors})

    return prompt_rows.select(F.col(key), "prompt").repartition(at_once, key).mapInPandas(call, REPLY_SCHEMA)


WAVE_SCHEMA = "prompt string, model string, insights string, error string"


def reply_in_waves(prompt_rows: DataFrame, model: str, client_factory: Callable[[], TextClient], path: str, wave: int = 64, at_once: int = 8) -> int:
    """Ask for a reply to every distinct ``prompt`` that has none at ``path`` yet, and store it there; how many calls failed.

    Prompts go out in waves of about ``wave``, each stored before the next, so a run that stops loses one
    wave of replies at most, and the next run asks only for what is missing. Failed calls are stored with
    their error and asked again by the next run. The ``model`` of a reply is the one that the client says
    has answered.
    """
    spark = prompt_rows.sparkSession
    stored = read_or_empty(spark, path, WAVE_SCHEMA).filter("error IS NULL").select("prompt")
    missing = prompt_rows.select("prompt").distinct().join(stored, "prompt", "left_anti")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            rows = []
            for prompt in batch["prompt"]:
                try:
                    text = client.generate(model, prompt)
                    if text is None:
                        raise ValueError("empty reply")
                    rows.append((prompt, getattr(client, "answered_by", model), text, None))
                except Exception as exc:
                    rows.append((prompt, model, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["prompt", "model", "insights", "error"])

    failed = 0
    waves = -(-missing.count() // wave)
    for k in range(waves):
        part = missing.filter(F.pmod(F.xxhash64("prompt"), F.lit(waves)) == k)
        calls = Observation(f"calls-{k}")
        (part.repartition(at_once, "prompt").mapInPandas(call, WAVE_SCHEMA).observe(calls, F.count("error").alias("failed"))
         .write.mode("append").parquet(path))
        failed += calls.get["failed"]
    return failed


def default_client() -> TextClient:
    return TableDigestClient()

