"""Spark DataFrame and Structured Streaming analytics jobs for a lead marketplace."""

from leadlens.session import build_session
from leadlens.settings import DateRange, Settings, configure

__all__ = ["DateRange", "Settings", "build_session", "configure"]
