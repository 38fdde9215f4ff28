"""Alert delivery: log every alert and, when a webhook is set, post it as JSON.

Posting runs on the executors, one partition of alerts per task, through
``mapInPandas``; each post becomes a row of the delivery log, so delivery
health can be audited like any other table. A failed post affects only its
own alert. Posts time out and are retried a bounded number of times, and
carry the transaction id as an idempotency key, so the receiver can drop
repeats of an at-least-once delivery.
"""

from __future__ import annotations

import datetime as dt
import logging
import random
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from txsentry.schemas import WEBHOOK_ATTEMPT
from txsentry.executors import ship_package_code

ship_package_code()

log = logging.getLogger("txsentry.alerts")


def _log_alerts() -> None:
    """Let alerts through to the executor's log, whose default level hides them."""
    if not log.isEnabledFor(logging.INFO):
        log.setLevel(logging.INFO)
    if not log.hasHandlers():
        log.addHandler(logging.StreamHandler())


@dataclass(frozen=True)
class WebhookSender:
    """HTTP POST of one JSON alert with a timeout and bounded retries."""

    url: str
    timeout_s: float = 5.0
    max_attempts: int = 3
    backoff_s: float = 0.5

    def post(self, payload: str, idempotency_key: str) -> tuple[int | None, str | None]:
        """One post: (status code or None on timeout, error text or None)."""
        req = urllib.request.Request(
            self.url,
            data=payload.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", "Idempotency-Key": urllib.parse.quote(idempotency_key)},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, None
        except urllib.error.HTTPError as exc:
            return exc.code, f"http {exc.code}"
        except TimeoutError:
            return None, "timeout"
        except OSError as exc:
            if "timed out" in str(exc):
                return None, "timeout"
            return None, f"connection error: {exc}"
        except Exception as exc:  # whatever goes wrong concerns this alert alone
            return None, f"{type(exc).__name__}: {exc}"


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _deliver_partition(sender: WebhookSender | None, sleep=None):
    import time

    pause = sleep or time.sleep

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _log_alerts()
        for pdf in batches:
            rows = []
            for tid, payload in zip(pdf["transaction_id"], pdf["alert_json"]):
                log.info("ALERT %s", payload)
                if sender is None:
                    continue
                for attempt in range(1, sender.max_attempts + 1):
                    sent_at = dt.datetime.now(dt.timezone.utc)
                    status, error = sender.post(payload, str(tid))
                    rows.append((random.getrandbits(62), tid, attempt, sent_at, status, error, payload))
                    if status is not None and 200 <= status <= 299:
                        break
                    if not _retryable(status):
                        break
                    if attempt < sender.max_attempts:
                        pause(sender.backoff_s * attempt)
            yield pd.DataFrame(rows, columns=WEBHOOK_ATTEMPT.fieldNames())

    return fn


def deliver_alerts(alerts: DataFrame, sender: WebhookSender | None = None) -> DataFrame:
    """Log every alert (``transaction_id``, ``alert_json``) and post it when a sender is set.

    Returns the delivery log: one row per post, with attempt number, time,
    status and error. Nothing happens until the result is written or counted.
    """
    return alerts.select("transaction_id", "alert_json").mapInPandas(_deliver_partition(sender), WEBHOOK_ATTEMPT)
