"""Models that estimate information missing from the library or the catalog.

Each supervised job reserves a fixed holdout set of labelled rows, writes its ``predictions`` and
holdout ``quality`` metrics under ``<output_dir>/<job>``, and logs the metrics.
"""
