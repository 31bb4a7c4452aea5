"""emporium: an e-commerce warehouse built on Spark.

The package merges operational extracts (customers, products, orders and
order lines) into a raw layer by key, models them as a star schema, builds
customer and product marts, audits them with distributed data-quality
checks and keeps the raw layer current from streamed change batches.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution choose the physical plan; no step collects table-sized data
on the driver.
"""

__version__ = "0.1.0"
