"""skytally: flight-snapshot analytics on Spark.

Turns polled flight feeds into a snapshot-partitioned raw zone, computes the
snapshot indicators (busiest airline overall and per continent, longest
flight, average regional flight length, leading aircraft manufacturer) and a
set of reports over feeds, details, the raw zone and its route network.
"""

__version__ = "0.1.0"
