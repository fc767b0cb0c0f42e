"""cardroom: analytics over online card-game activity, written on Spark's DataFrame API.

The library reads player, game and action (event) tables, either as Parquet tables or as
raw JSON lines delivered to a landing area, and computes the reports a game operator
asks for: the most active players, the busiest locations, calendar pivots of actions,
data-quality checks on repeated or conflicting records, and their streaming forms.

Every function takes and returns DataFrames; nothing collects rows to the driver.
"""
