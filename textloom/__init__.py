"""textloom: preparing and evaluating text training data as Spark DataFrame jobs.

The package turns a labelled short-post corpus into exact, repeatable
train/validation/test splits, token ids, packed or padded sequences,
masked-LM examples and shuffled batches; it scores and fits lightweight
models on Spark and turns training logs into tables of loss, accuracy,
best epochs and checkpoints.

Layout:

* ``functions`` - column expressions (hash draws, label rules, array maths).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``sources``   - readers and writers (CSV, JSON feed, stored tables).
* ``plans``     - jobs that bind operators to input tables, one per report.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

import sys

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

# Python code that runs inside tasks (Arrow maps, streaming state functions)
# is shipped by value, so executors need no installed copy of the package.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
