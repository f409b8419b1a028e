"""Jobs: read tables from a folder, run operators, write and return results.

Every job takes the Spark session and the folder holding the input tables
(``raw_plays``, ``play_polls``, ``artist_snapshots``, ``album_snapshots``, one
Parquet table each) and returns a DataFrame.  Jobs that write tables do so
below a fresh run folder inside the shared folder named by
``spark.checkpoint.dir``.
"""
