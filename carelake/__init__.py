"""carelake: Spark jobs for multi-hospital intensive-care records.

The library turns raw ICU source tables (patient, diagnosis, lab, medication,
past history, severity inputs) into a labelled stay cohort, early-stay
features, hospital profiles, repeatable training splits, model scores and
evaluation tables. Every operator is a ``DataFrame -> DataFrame`` function;
``carelake.plans`` composes them into jobs that read a folder of source
tables and return a result ``DataFrame``.
"""

__version__ = "0.1.0"
