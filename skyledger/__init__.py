"""skyledger: flight-operations analytics on Spark.

Every job is a lazy DataFrame transformation: reports, profiles, data-quality
checks, graph and model jobs read the flight tables and return a DataFrame that
Spark plans and runs. Sources and sinks live in ``skyledger.sources``, column
expressions in ``skyledger.functions``, reusable relational pieces in
``skyledger.operators``, the queries themselves in ``skyledger.plans`` and the
streaming jobs in ``skyledger.streaming``.
"""

__version__ = "0.1.0"
