"""tundra: climate-data integration on Apache Spark.

The library cleans daily weather-station readings, reshapes national
greenhouse-gas and vehicle tables, merges them into one country-year panel,
summarises glacier inventories and surveys, matches glaciers to stations and
places, and writes the results as files, documents, keyed tables or streams.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per job; input and output live at the edges
(``tundra.sources`` and ``tundra.sinks``).
"""

__all__ = ["schemas"]
