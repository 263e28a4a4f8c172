"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a DataFrame of texts, pages or
conversations; ``queries`` applies them to a folder of Parquet tables.
"""
