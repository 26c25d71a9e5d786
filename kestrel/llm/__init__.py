"""Preparing text for language-model training, as Spark jobs.

Each module holds one operation that takes a DataFrame and returns one;
``queries`` applies them to a folder of tables. The rest of the library does
not import this package.
"""
