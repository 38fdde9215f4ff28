"""Default parameters of the monitoring rules and jobs."""

from __future__ import annotations

import datetime as _dt

# The fixed amount rule: a payment is suspicious when amount > this value.
AMOUNT_THRESHOLD = 30000.0

# Recent-alert question: how far back from "now" to look, and how many rows to report.
LOOKBACK_SECONDS = 60
TOP_K = 20

# The alert poller asks the recent-alert question every POLL_EVERY_SECONDS.
POLL_EVERY_SECONDS = 10

# Trigger interval of the history sink.
HISTORY_TRIGGER = "5 seconds"

# Messages arriving more than this long after their event time never alert.
ALERT_LATENESS_SECONDS = 60

# Column limits of the history table (characters are Unicode code points).
MAX_ID_CHARS = 255
MAX_CURRENCY_CHARS = 10
MAX_LOCATION_CHARS = 255

# Amounts are stored as DECIMAL(20,2).
AMOUNT_DECIMAL = "decimal(20,2)"

# Alert message texts.
ALERT_TITLE = "Suspicious transaction detected"
ALERT_REASON_TEMPLATE = "Amount above threshold {threshold}"

UTC = _dt.timezone.utc
