"""Structured Streaming jobs that incrementally update tables as source files arrive.

Rows can arrive months late and must not be dropped, so no watermark could safely evict state.
The jobs persist their state in tables instead, partitioned so that each micro-batch reads only
the data it can affect. Their joins then run with adaptive query execution, which handles skew.
"""
