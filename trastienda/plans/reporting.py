"""Logging of job run metrics."""

import logging
from typing import Any

Report = dict[str, Any]

_log = logging.getLogger("trastienda")


def report(job: str, **metrics: Any) -> Report:
    """Log and return a completed job's metrics."""
    _log.info("%s: %s", job, metrics)
    return metrics
