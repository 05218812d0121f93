"""Statistics and models that need more than a single aggregation or window function.

Spark partitions the data into blocks of bounded size. NumPy or MLlib reduces each block to
sufficient statistics or candidates, which Spark then merges. No task has to load an entire indicator or year.
"""
