"""tellerscope: compliance and cash-operations reports for a crypto-ATM operator, on Spark.

Pipelines are DataFrame-in, DataFrame-out functions in ``tellerscope.plans``,
built from the column rules in ``tellerscope.functions`` and the table
operators in ``tellerscope.operators``. ``tellerscope.sources`` reads and
writes the tables; ``tellerscope.streaming`` keeps some reports current as
rows arrive.
"""

__version__ = "0.1.0"
