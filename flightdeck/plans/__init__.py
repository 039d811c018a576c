"""The reports, as functions from input DataFrames to a result DataFrame.

Plans take the tables as DataFrames with the standard column names, so the
same report runs over Parquet tables, delimited files or a stream.  They
never trigger an action except where a size check decides a join strategy.
"""
