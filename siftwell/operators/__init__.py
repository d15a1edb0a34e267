"""Domain-agnostic DataFrame operators.

Results are exact unless documented otherwise. No operator requires all rows of a key in one task.
"""
