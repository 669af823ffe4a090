"""rigsight: drilling-rig sensor analytics as composable Spark DataFrame jobs.

Every operator is a plain function from DataFrame(s) to DataFrame that works on
many wells at once.  Per-well ordered work (sequence numbers, forward fills,
lags, rolling windows, runs) is cut into contiguous chunks so a single very
large well is spread over many tasks instead of landing in one.
"""

__version__ = "0.1.0"
