"""Result tables that are updated incrementally from streaming sources.

Freight data arrives up to months late and none of it may be dropped, so a watermark could never evict state. The
streaming queries are therefore stateless and keep their state in external tables partitioned by key. That state is
not limited by executor memory or disk, and adaptive query execution, which Spark disables for stateful streams, can
still split skewed keys.
"""
