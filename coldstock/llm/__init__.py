"""Preparation of language-model training text: one module per operator.

Every operator takes and returns DataFrames. The modules named after a job hold
its general interface and a function ``(spark, root)`` that applies it to the
tables under ``root``.
"""
