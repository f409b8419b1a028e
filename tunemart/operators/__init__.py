"""DataFrame -> DataFrame operators.

Operators never read or write storage and never collect table data; they
return lazy plans that the jobs in ``tunemart.plans`` compose.
"""
