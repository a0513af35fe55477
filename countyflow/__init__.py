"""County analytics on Spark.

Cleans yearly census, labor, school, crime and hazard extracts into county
panels, allocates state totals to counties, projects 2065 population under
climate-migration scenarios, measures the resulting pressure on schools,
housing and jobs, and builds indices, rankings, reports and map layers.

Every job is a function from DataFrames to DataFrames; ``countyflow.jobs``
wraps each one as ``job(spark, folder)`` over a folder of Parquet tables.
"""

__all__ = ["config"]
