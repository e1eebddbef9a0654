"""Recover the building of records that failed geocoding, using other records with the same address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct

from lotwatch.cluster import checkpointed
from lotwatch.operators.joins import skew_join


def recover_cells(records: DataFrame, max_addresses: int) -> DataFrame:
    """Correct each record's ``cell`` using its ``address``, and add ``at_fallback`` and ``status``.

    Both input columns are nullable. A cell with more than ``max_addresses`` addresses is treated as a
    geocoder fallback. Records in any other cell are trusted and marked ``located``. The rest are
    ``recovered`` if one cell holds a strict majority of the located records for their address.
    Otherwise they get a null cell and are ``ambiguous`` (no majority) or ``unmatched`` (no located records).

    The logic runs on distinct (address, cell) pairs, so the many records at a fallback do not cause skew.
    """
    records = checkpointed(
        records.withColumn("site", struct("address", "cell")).drop("address", "cell")
    )
    sites = checkpointed(
        records.groupBy("site").agg(count("*").alias("records")).select("*", "site.*")
    )
    address_counts = sites.dropna().groupBy("cell").agg(count("*").alias("addresses"))
    fallback_cells = checkpointed(
        address_counts.filter(col("addresses") > max_addresses)
    )
    flagged_sites = skew_join(sites, fallback_cells, ["cell"], weight="addresses")
    flagged_sites = checkpointed(
        flagged_sites.withColumn("at_fallback", isnotnull("addresses"))
    )

    is_located = expr("cell IS NOT NULL AND NOT at_fallback")
    located_sites = flagged_sites.filter(is_located).withColumn(
        "status", lit("located")
    )
    majority_cell = expr(
        "if(2 * max(records) > sum(records), max_by(cell, records), NULL) AS cell"
    )
    address_lookup = (
        located_sites.dropna(subset="address").groupBy("address").agg(majority_cell)
    )
    address_lookup = address_lookup.withColumn(
        "status", expr("if(cell IS NULL, 'ambiguous', 'recovered')")
    )
    unlocated_sites = (
        flagged_sites.filter(~is_located)
        .drop("cell")
        .join(address_lookup, "address", "left")
        .fillna({"status": "unmatched"})
    )

    site_lookup = checkpointed(
        located_sites.unionByName(unlocated_sites).select(
            "site", "records", "at_fallback", "status", "cell"
        )
    )
    return skew_join(records, site_lookup, ["site"], weight="records").drop(
        "site", "records"
    )
