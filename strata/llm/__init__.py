"""Training-data operators: language, toxicity, duplicates, secrets, tokens, packing, vectors, pages.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to whole tables as functions of ``(spark, root)``.
"""
