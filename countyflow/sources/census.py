"""Row rules shared by the yearly census extracts.

* A row's year is the first run of four digits in its ``source_file``; rows
  without one are ignored.
* ``county_fips`` is STATE padded to 2 plus COUNTY padded to 3.
* For each (county_fips, year) only the row with the greatest
  (source_file, STATE, COUNTY) counts; rows equal in those are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.functions.codes import fips_code, year_from_text
from countyflow.operators.transforms import keep_latest


def census_rows(raw: DataFrame, measures: dict[str, Column | str] | None = None, keep_name: bool = True) -> DataFrame:
    """Deduplicated census rows with identity columns and raw measure text.

    ``measures`` maps an output name to a source column (or expression over
    the raw row); values stay text here and are parsed by the caller.
    Returns county_fips, year, state, county, [name], measures...
    """
    measures = measures or {}
    cols = [
        fips_code("STATE", "COUNTY").alias("county_fips"),
        year_from_text("source_file").alias("year"),
        F.col("source_file").alias("__src"),
        F.col("STATE").alias("__st"),
        F.col("COUNTY").alias("__co"),
    ]
    if keep_name:
        cols.append(F.col("NAME").alias("name"))
    cols += [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in measures.items()]
    rows = raw.select(*cols).where(F.col("year").isNotNull())
    latest = keep_latest(rows, ["county_fips", "year"], ["__src", "__st", "__co"])
    ident = [
        "county_fips",
        "year",
        F.substring("county_fips", 1, 2).alias("state"),
        F.expr("substring(county_fips, 3)").alias("county"),
    ]
    if keep_name:
        ident.append("name")
    return latest.select(*ident, *measures.keys())

