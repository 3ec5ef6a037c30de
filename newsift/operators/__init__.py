"""DataFrame operators.

Feature extraction and scoring operators consume a ``text`` column and pass through all other
columns. The passthrough columns must uniquely identify each row, so include an id column, and
select only the columns needed in the output.
"""
