"""bedside: Spark analytics for intensive-care event data.

The package runs a cirrhosis ICU-mortality study as Spark jobs:

* ``bedside.sources``   typed scans of the clinical tables, the BMI line parser and table sinks
* ``bedside.functions`` column expressions (time arithmetic, MELD and SIRS scoring, text clean-up)
* ``bedside.operators`` reusable DataFrame operators for keyed, irregular event data
  (nearest-in-time join, band and interval joins, first-per-key, per-period pivots)
* ``bedside.plans``     the clinical jobs composed from them (cohort, first-day values, MELD,
  SOFA, ventilation, SIRS, feature table, diagnoses, audits and data-quality reports)
* ``bedside.streaming`` incremental versions of MELD, SIRS and first-day values

Every function takes and returns DataFrames (or takes a SparkSession and a source directory) and
leaves physical planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
