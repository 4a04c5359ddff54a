"""Structured Streaming jobs over arriving sales-line uploads.

Uploads land as Parquet files in a folder; the jobs read that folder as a
file stream with a declared schema. Jobs that keep totals across batches use
`foreachBatch` and store every batch's output and state in folders named by
batch id, written with overwrite: a batch replayed after a restart rewrites
the same folders, so nothing is lost or counted twice.
"""
