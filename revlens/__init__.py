"""revlens: order and sales analytics on Spark DataFrames.

Revenue and profit breakdowns, growth rates, rankings, pivots, distribution
statistics and report measures over an order table, plus loading, cleaning
and export jobs. See the README for the module map.
"""

__version__ = "0.1.0"
