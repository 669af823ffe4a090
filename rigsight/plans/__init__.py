"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet file per table (``rig_samples.parquet``,
``wells.parquet``, ...).  Jobs compose the operators and add nothing of
their own beyond choosing inputs and output columns.
"""
