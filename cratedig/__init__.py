"""cratedig: album-catalogue curation as Spark DataFrame jobs.

The library turns a spreadsheet-style album catalogue, a store of fetched
release metadata, a cover-image index and batches of listen / addition
requests into validated, enriched and published tables.  Every job is a
function from DataFrames to a DataFrame built from Spark's own functions, so
Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
