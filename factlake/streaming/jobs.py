"""Streaming job factories by name. Each takes the input tables and optional max files per batch."""

from factlake.streaming import landing, monitors

STREAM_JOBS = {
    "facts": landing.facts_stream,
    "dimension": landing.dimension_stream,
    "marts": landing.marts_stream,
    "alerts": monitors.filing_alert_stream,
    "arrivals": monitors.arrival_stream,
    "matches": monitors.filing_match_stream,
}
