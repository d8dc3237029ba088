"""Music-catalog graph analytics on Spark.

Collected playlist-track rows are cleaned, typed and turned into a property
graph held as plain node and edge DataFrames (playlists, tracks, artists,
albums, countries, genres and the links between them). Every question over the
graph is a DataFrame-to-DataFrame function, so Catalyst plans it end to end and
nothing is collected to the Spark driver.
"""

from tunegraph.plans.graph import CatalogGraph

__all__ = ["CatalogGraph"]
