"""Job functions by name, looked up in the library's plan and streaming modules."""

from __future__ import annotations

from vocalyst.plans import chat, dashboard, epics, requests, retrieval, survey, tickets, uploads
from vocalyst.streaming import jobs as streams

MODULES = (dashboard, survey, tickets, epics, retrieval, chat, uploads, requests, streams)
STREAMING = {
    "feedback_counts_stream", "sales_icp_stream", "survey_backlog_stream", "ticket_extracts_stream",
    "weekly_feedback_volume", "reply_failure_monitor",
}


def job(name: str):
    if name in STREAMING:
        return getattr(streams, name)
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
