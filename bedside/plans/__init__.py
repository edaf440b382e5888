"""Clinical jobs composed from the operators.

Each module has DataFrame-to-DataFrame functions (inputs are the typed tables) and ``run_*``
functions taking ``(spark, source)`` -- a SparkSession and the directory holding the tables -- that
read the tables and return the result.
"""
