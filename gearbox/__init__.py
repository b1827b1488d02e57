"""gearbox: warranty, reliability and plant analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared table schemas, file/JDBC readers and writers.
* ``functions`` - column-expression helpers (text, dates, distributions).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the registered analytical jobs, one function per report.
* ``streaming`` - Structured Streaming jobs over the feeds.
"""

__version__ = "0.1.0"
