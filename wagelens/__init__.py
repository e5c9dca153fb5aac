"""Spark jobs that compare salaries advertised on job portals with official wage statistics."""

from wagelens.session import build_session
from wagelens.sources.store import TableStore

__all__ = ["TableStore", "build_session"]
