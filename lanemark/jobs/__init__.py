"""Jobs that validate their input, compute part of the cost model and publish the results as tables."""
