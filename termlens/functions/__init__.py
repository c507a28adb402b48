"""Column expressions that run entirely in the JVM.

Building an expression takes several Py4J calls per operator, so the builders of large expressions
take a column name and cache their result.
"""
