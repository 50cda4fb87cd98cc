"""shopstar: retail sales analytics, data quality and warehouse loading on Apache Spark.

Every job is a composable DataFrame function that Spark plans and runs:

* ``shopstar.sources``   readers and writers: tables, landed files, snapshots, Feather, zip, REST, JDBC
* ``shopstar.functions`` column-level helpers: de-duplication, statistics, bins, money, JSON rules
* ``shopstar.operators`` reusable DataFrame -> DataFrame operators: profiling, checks, documents, warehouse
* ``shopstar.plans``     the named analyses, each a function of ``(spark, data_dir)``
* ``shopstar.streaming`` continuously maintained summaries over table streams
"""

__version__ = "0.1.0"
