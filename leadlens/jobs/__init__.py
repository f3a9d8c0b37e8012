"""Jobs that write output: staging, the warehouse, the report store, models and exports.

Jobs that maintain tables can be rerun on the same directory. Exports and models need a new directory for each run.
"""
