"""Expressions that run inside the JVM.

Most are ``Column`` functions. Those that are nested into array lambdas return SQL text instead.
"""
