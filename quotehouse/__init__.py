"""quotehouse: a Spark-native daily equity-price warehouse.

Raw daily-series JSON payloads are landed, flattened into open/high/low/close/volume bars,
cleaned, and loaded incrementally into a star schema (calendar and company dimensions around a
fact table of daily prices). Fixed reports, dashboard datasets and integrity checks read that
warehouse. Every step is a DataFrame transformation planned by Catalyst; nothing is collected
except scalars such as a watermark or an audit count.

Subpackages:

* ``functions`` - column expressions shared by all jobs (number parsing, rounding rules,
  calendar arithmetic, payload tests).
* ``sources`` - readers and writers: landing zone, processed CSV, warehouse tables, JDBC.
* ``operators`` - DataFrame-to-DataFrame steps: ingestion, cleaning, dimensions, loading,
  integrity checks and reports.
* ``plans`` - end-to-end batch jobs built from the operators.
* ``streaming`` - Structured Streaming versions of ingestion.
"""

__version__ = "0.1.0"
