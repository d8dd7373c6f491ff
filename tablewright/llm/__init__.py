"""Operators that prepare text collections for training language models.

Each module holds one operator with its own general interface and, at its
end, the query that applies it to the tables of a folder.  Every operator
runs as Spark jobs over whole tables; Python runs only inside tasks, on
bounded slices of Arrow batches.
"""
