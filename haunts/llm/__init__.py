"""Preparing text for language-model training: filters, deduplication, mixing and output formats.

Every operator takes and returns DataFrames and runs as Spark jobs. Functions
whose name ends in ``_job`` take (spark, folder of tables) and apply the
operator to the whole table it is meant for.
"""
