"""Records of any column types as CSV files that read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.jsoncells import CSV_OPTIONS, from_cell, to_cell
from carelake.sources.store import read_table, write_table


def export_csv(records: DataFrame, name: str, site: str = "hospital_id") -> DataFrame:
    """Write records as CSV, one folder for each site, and return what these files hold, typed as before.

    Every cell but the site is a piece of JSON, see :mod:`carelake.functions.jsoncells`. Readers take the newest complete
    export of a name, so a new one replaces it. Rebalancing brings each site's records together in one pass; adaptive
    execution writes a site with many records in several tasks. Sorting by range would build all records twice, once for a sample.
    """
    types = dict(records.dtypes)
    site_type = types.pop(site)
    cells = records.hint("rebalance", F.col(site)).select(site, *[to_cell(F.col(c)).alias(c) for c in types])
    write_table(cells, name, fmt="csv", partition_by=[site], options=CSV_OPTIONS)
    schema = ", ".join([*(f"`{c}` string" for c in types), f"`{site}` {site_type}"])
    back = read_table(records.sparkSession, name, fmt="csv", options=CSV_OPTIONS, schema=schema)
    return back.select(*[F.col(c) if c == site else from_cell(F.col(c), types[c]).alias(c) for c in records.columns])
