"""tableworks: batch ETL and analytics written as DataFrame functions on built-in Spark SQL.

The package holds three pipelines and the relational patterns they are made of:

* a consumer-lending ledger fed by daily drops (upserts, an append-only ledger, loan
  balances, defaulters and resolutions),
* a fund-price warehouse that parses sectioned text reports into a star schema,
* ten-minute statistics over wind-turbine telemetry,

plus the SQL patterns behind them: null-aware exclusion, ordered string aggregation,
recursive hierarchies, top-k and surrogate keys.

Every function takes and returns DataFrames; reading and writing stay at the edges
(``tableworks.sources``) and clocks are arguments, so every result is reproducible.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
