"""Inputs: Parquet tables, JSON-lines files under fixed schemas, delivered landing lines,
and seeded synthetic data."""

from cardroom.sources.json_lines import read_events, read_games, read_players
from cardroom.sources.tables import read_table

__all__ = ["read_events", "read_games", "read_players", "read_table"]
