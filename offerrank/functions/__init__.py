"""Column expressions built only from Spark's built-in functions, so they run in the JVM.

The helpers take column names. Most return a ``Column``; those used inside larger expressions return SQL strings,
which need one JVM call where the equivalent tree of ``Column`` operators would need hundreds.
"""
