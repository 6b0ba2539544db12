"""tillroll: market-basket and seasonal analysis of retail orders on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions (``tillroll.operators``),
jobs over a folder of shop tables live in ``tillroll.plans``, and streaming or
incremental variants in ``tillroll.streaming``.
"""

__version__ = "0.1.0"
