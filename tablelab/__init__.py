"""tablelab: table profiling, cleaning, statistical exploration and k-means
segmentation as Spark DataFrame jobs.

Every operator takes and returns Spark DataFrames (or small fitted objects that
emit Column expressions), so Catalyst plans the whole job and only results
bounded by the number of columns, classes, bins or clusters reach the driver.
"""

__version__ = "0.1.0"
