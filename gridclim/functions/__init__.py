"""Column expressions made of built-in functions.

They give the same result in any session time zone, with ANSI mode on or off.
"""
