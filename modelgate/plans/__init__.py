"""Queries over the tables, one function per report or job, with DuckDB SQL where it applies."""
