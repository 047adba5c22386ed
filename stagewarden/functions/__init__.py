"""Column expressions shared by the operators. All of them run inside the JVM.

Building an expression costs one JVM call per node, so large expressions are cached.
"""
