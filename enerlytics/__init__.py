"""Building-energy analytics on Spark DataFrames.

The package turns raw meter, weather, certificate, survey, sensor and
schedule tables into curated tables, profiles, forecasts, verified savings,
thermal parameters and tariff costs for whole portfolios at once.

Layout:

- ``sources``: table readers with fixed schemas and curated-table writers.
- ``functions``: ``Column`` builders (calendar parts, codebooks, tariffs).
- ``operators``: reusable ``DataFrame -> DataFrame`` steps (curation,
  interpolation, statistics, sampling, per-key least squares, metrics).
- ``plans``: the end-to-end jobs, one function per query, each taking a
  Spark session and the folder that holds the input tables.
- ``streaming``: incremental and streaming loads.
"""

__all__ = ["session"]
