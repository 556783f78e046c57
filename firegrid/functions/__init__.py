"""Column expressions.

Simple functions accept Columns or column names. The geometry and JSON functions accept only column
names: their expression trees have hundreds of nodes, so they are built as SQL strings and sent to
the JVM in one call instead of one call per node.
"""
