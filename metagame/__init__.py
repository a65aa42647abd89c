"""Monthly competitive-battle usage warehouse on Spark.

Lands statistics and catalog documents, flattens them into raw tables, keeps
the newest load of every record, builds a star schema of dimensions and facts,
answers usage, teammate, move and type questions over it, and checks the
result against declared data-quality rules.

Every job is a function from DataFrames (or a table folder) to a DataFrame,
written with Spark's built-in operators so that Catalyst plans it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
