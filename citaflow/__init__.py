"""citaflow: a Spark-native warehouse for driving-licence appointment data.

The package builds a small star schema (staging views, an equal budget split,
a service dimension, a request dataset and an appointment fact), runs the
analyses that sit on it (annual profit, a what-if operating cost, sampled
completion counts, regressions and trends), normalises a fleet register whose
items are packed as ``type:quantity`` lists, and loads the raw CSV exports the
warehouse starts from.

Layout:

* ``sources``   - reading raw tables, CSV exports and JDBC, and the layered
  catalog that stores views and tables.
* ``functions`` - column expressions whose semantics differ from Spark's
  defaults (null-safe concatenation, integer division, keyed hashing, ...).
* ``operators`` - reusable DataFrame operators: gap-free numbering, keyed
  sampling, packed-list unpacking, skew-aware and size-checked joins,
  least-squares fits.
* ``plans``     - the warehouse models and analyses as DataFrame -> DataFrame
  functions.
* ``streaming`` - Structured Streaming and incremental variants.
* ``jobs``      - runnable jobs: each takes ``(spark, data_dir)``, reads the
  raw tables under ``data_dir``, runs one plan and performs its storage steps.

``python -m citaflow`` lists and runs the jobs from a shell.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
