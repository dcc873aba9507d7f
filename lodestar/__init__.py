"""lodestar: batch data-reliability monitoring on Spark.

The library profiles every batch of a table in one pass, evaluates declarative
quality rules, compares each batch with a robust baseline of earlier batches,
turns findings into explainable health scores, walks dataset lineage, folds
findings into incidents and confirms recovery.  Every public function takes and
returns Spark DataFrames; nothing is collected to the driver except scalar
parameters and rule definitions.
"""

__version__ = "0.1.0"
