"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with a general interface and the report that
applies it to whole tables.  Nothing outside this subpackage imports it.
"""
