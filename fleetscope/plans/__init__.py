"""Dashboard reports and end-to-end jobs composed from the operators.

Each report takes DataFrames and parameters.  Each module also exposes
``run_<report>(spark, base)`` functions that read the fleet's stored tables
from folder ``base`` and run the report with its standard parameters.
"""
