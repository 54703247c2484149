"""tidemark: Spark jobs for ingesting and curating e-commerce price observations.

Delivered CSV batches are cleaned into stable product keys, deduplicated,
loaded incrementally into a current-price table, checked against data-quality
rules, and analysed, all as distributed DataFrame plans.
"""
