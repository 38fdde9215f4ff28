"""DataFrame operators: decoding and scoring, constraints, key semantics, alerts, reports."""
