"""Column expressions and naming conventions shared by the operators.

Each function takes column *names* and returns one ``Column``. Formulas are written as Spark SQL strings, which keeps them
readable and cheap to build for extracts with hundreds of condition columns.
"""
