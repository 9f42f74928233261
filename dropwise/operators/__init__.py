"""Relational building blocks: row changes, row history, rankings and audits."""
