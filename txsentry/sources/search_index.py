"""Bulk writes to a search index, with a result for every document.

Documents are sent from the executors, many in one request. Each carries its
arrival as an external version: the index then keeps the newest document of an
id in whatever order tasks send them, and a repeated request changes nothing.
So no shuffle is needed, and a lost task or a restart may send again.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.executors import ship_package_code

ship_package_code()

# What the index takes: bytes of an id, and of a text that it keeps as one term.
LONGEST_ID = 512
LONGEST_TERM = 32_766

# A newer document of the id is already there.
VERSION_CONFLICT = 409


class BulkSender(Protocol):
    def send(self, lines: list[str]) -> list[str | None]:
        """Send documents, each as an action line and a source line; return for each why it was refused, or null."""


@dataclass(frozen=True)
class HttpBulkSender:
    """Posts documents to the bulk address of a search engine."""

    url: str
    timeout_s: float = 60.0
    attempts: int = 5
    backoff_s: float = 1.0

    def send(self, lines: list[str]) -> list[str | None]:
        """Documents that the engine was too busy for are sent again; after the last attempt the task fails."""
        reasons: list[str | None] = [None] * len(lines)
        left = list(range(len(lines)))
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_s * 2**attempt)
            body = "".join(lines[i] + "\n" for i in left).encode()
            request = urllib.request.Request(self.url, data=body, method="POST", headers={"Content-Type": "application/x-ndjson"})
            try:
                with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                    items = [next(iter(item.values())) for item in json.load(response)["items"]]
            except OSError:
                continue
            busy = []
            for i, item in zip(left, items):
                if item["status"] == 429 or item["status"] >= 500:
                    busy.append(i)
                elif item["status"] >= 300 and item["status"] != VERSION_CONFLICT:
                    reasons[i] = str(item.get("error", {}).get("type", item["status"]))
            left = busy
            if not left:
                return reasons
        raise RuntimeError(f"the search index did not take {len(left)} documents in {self.attempts} attempts")


def refusal() -> Column:
    """Why the index would refuse a scored message, or null: its ``id``, its ``amount`` or a ``text``."""
    amount = F.col("amount")
    too_long = lambda c: F.coalesce(F.octet_length(c) > LONGEST_TERM, F.lit(False))
    return (
        F.when(~F.coalesce(F.octet_length("transaction_id").between(1, LONGEST_ID), F.lit(False)), "id")
        .when(F.isnan(amount) | (F.abs(amount.cast("float")) == float("inf")), "amount")
        .when(too_long("currency") | too_long("location"), "text")
    )


def bulk_line() -> Column:
    """A scored message as the index loads it: an action line with its id and version, and its fields.

    The version is the arrival in milliseconds, then the last 20 bits of the
    offset. The event time is written as ``@timestamp``, in epoch milliseconds.
    """
    version = F.shiftleft(F.unix_millis("arrival"), 20) + F.col("offset").bitwiseAND(F.lit((1 << 20) - 1))
    action = F.struct(F.struct(F.col("transaction_id").alias("_id"), version.alias("version"), F.lit("external_gte").alias("version_type")).alias("index"))
    fields = ["transaction_id", "user_id", "amount", "currency", "timestamp", "location", "merchant_id", "is_suspicious_rule"]
    source = F.struct(*fields, F.unix_millis("event_time").alias("@timestamp"))
    return F.concat_ws("\n", F.to_json(action), F.to_json(source, {"ignoreNullFields": "false"}))


def send_documents(documents: DataFrame, sender: BulkSender, at_once: int = 1000) -> DataFrame:
    """Send each row's ``line`` unless it has a ``reason`` already; the rows come back with the reasons of the index, without ``line``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(at, at_once) for some in batches for at in range(0, len(some), at_once)):
            reasons = batch.column("reason").to_pylist()
            open_rows = [i for i, reason in enumerate(reasons) if reason is None]
            if open_rows:
                results = sender.send(batch.column("line").take(pa.array(open_rows)).to_pylist())
                for i, reason in zip(open_rows, results, strict=True):
                    reasons[i] = reason
            kept = batch.drop_columns(["line", "reason"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(reasons, pa.string())], names=[*kept.schema.names, "reason"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("line", "reason")]
    return documents.mapInArrow(run, ", ".join([*kept, "reason string"]))
