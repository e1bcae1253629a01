"""shoppulse: real-time shop analytics on Spark DataFrames.

App logs and database change messages go in; daily active devices, hourly order
value, shared-device alerts, wide sale rows, dashboard reports and product search
come out. Every operator is a DataFrame -> DataFrame function built from Spark's
own expressions, so the same code serves batch reads and Structured Streaming.
"""

__version__ = "0.1.0"
