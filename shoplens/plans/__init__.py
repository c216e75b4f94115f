"""Predefined queries over a directory of the shop's tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Each ``*_sql`` module
implements its sibling module's queries in DuckDB SQL, and the tests compare the results.
"""
