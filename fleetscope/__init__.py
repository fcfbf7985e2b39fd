"""fleetscope: Spark-native analytics for the telemetry of database fleets.

Every public function takes and returns Spark DataFrames.  The package is
organised as:

* ``sources``   - readers and writers for archived telemetry formats
* ``functions`` - Column-level helpers (series keys, IEEE arithmetic, names)
* ``operators`` - DataFrame-to-DataFrame operators (ranges, histograms, routing)
* ``plans``     - dashboard reports and end-to-end jobs built from operators
* ``streaming`` - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
