"""Load-test analytics on Spark.

Turns request logs of any number of load-test runs into exact latency
percentiles, throughput, error breakdowns and timelines; ranks endpoints,
grades and compares runs, parses model-written findings, flattens stored API
definitions into operation catalogs and audits generated test plans.  Every
operator is a function from DataFrames to a DataFrame; the jobs in
``loadgauge.plans`` wire them to stored tables.
"""

__version__ = "0.1.0"
