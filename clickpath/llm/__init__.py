"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its
end, a table-level entry point taking ``(spark, folder)``.  Nothing else in
the package imports this subpackage.
"""
