"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query only selects its input tables and ``settings``; the logic lives in the operators, models,
jobs and streams, which accept arbitrary DataFrames, parameters and output paths. Queries that
write output read it back and return it. They write under ``spark.panelwright.outputRoot`` if it is
set, and otherwise to temporary storage that is removed when the application exits. The years in their
docstrings are the defaults.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL, which are not
designed to scale. The tests compare the results of the two.
"""
