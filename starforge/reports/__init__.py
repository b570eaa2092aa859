"""Reports on revenue, stores, customers and baskets.

Most take denormalized facts with natural keys, dimension attributes and revenue in `cents`. These
come from `star.facts.build_source_facts`, or from a stored warehouse via `Warehouse.describe`.
"""
