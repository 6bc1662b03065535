"""Named jobs over a folder of harvest tables.

Each job is a function `(spark, tables_dir) -> DataFrame` that reads the tables it
needs from `tables_dir` (`<name>.parquet`) and runs the operators of this library.
Territory settings that the gazetteer does not carry (constituencies, bounding box,
zone label) are in `Settings`.
"""
