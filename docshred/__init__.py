"""docshred: turn tables of GZIP-compressed JSON order documents into typed relational
tables with Spark, and pack flat order tables back into such documents.

Every public operator takes and returns Spark DataFrames and runs on the executors; nothing
is collected to the driver.  Entry points:

* :mod:`docshred.operators.payload` -- inflate, decode and parse payload columns.
* :mod:`docshred.operators.shred` -- declarative table specs that flatten documents.
* :mod:`docshred.orders` -- the order document schema and its four table specs.
* :mod:`docshred.pipeline` -- the full-refresh load of the four order tables.
* :mod:`docshred.plans` -- reports and checks over envelopes and flat order tables.
* :mod:`docshred.streaming` -- incremental and streaming loads.
"""

__version__ = "0.1.0"
