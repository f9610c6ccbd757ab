"""Spark jobs for a meal-ordering service: intake, pricing, integrity, reports and models."""

from plateflow.session import build_session
from plateflow.sources.warehouse import Warehouse, read_tables
from plateflow.tables import Change, Merge, Tables

__all__ = ["Change", "Merge", "Tables", "Warehouse", "build_session", "read_tables"]
