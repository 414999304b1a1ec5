"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Those that annotate rows preserve all input columns,
overwriting any with the same name as an output column. Multi-pass operators checkpoint intermediate
results to ``spark.checkpoint.dir`` to tolerate executor loss.
"""

from feedlake.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)
