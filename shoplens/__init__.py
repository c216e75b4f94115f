"""Recommendations and activity analytics for an online shop, on Apache Spark."""

from shoplens.session import build_session, configure

__all__ = ["build_session", "configure"]
