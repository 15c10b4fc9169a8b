"""End-to-end queries over the corpus tables, each a function of (spark, data_dir).

Every module keeps, beside its queries, DuckDB SQL that states what the query
returns over the same tables; the tests compare the two.
"""
