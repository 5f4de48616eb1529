"""visitflow: waiting-time analytics and staff planning for a network of service branches.

Everything is expressed as Spark DataFrame operations so that the same code runs on a
laptop and on a large cluster:

* ``visitflow.functions`` - column expressions (parsing, derived fields).
* ``visitflow.sources``   - readers and writers (visit exports, upload folders, stored tables).
* ``visitflow.operators`` - DataFrame -> DataFrame building blocks (cleaning, statistics,
  demand, staffing).
* ``visitflow.plans``     - end-to-end jobs that take ``(spark, tables_dir)`` and return a
  DataFrame.
* ``visitflow.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
