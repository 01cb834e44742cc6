"""Prescribing records on Apache Spark.

Bronze release files are cleaned into a period-partitioned silver table and
summarised into practice, drug and regional gold tables. Reports, audits,
analyses, ingest checks and streaming refreshes run on top of them. See
``rxlake.plans.jobs`` for one runnable job per question and the README for
the layers and the design.
"""

__version__ = "0.1.0"
