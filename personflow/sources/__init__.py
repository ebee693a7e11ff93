"""Where rows come from and go to: table folders, topics, rate-limited
sequences and synthetic feeds."""

from personflow.sources.tables import read_table

__all__ = ["read_table"]
