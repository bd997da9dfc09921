"""Preparation of language-model training data: text scans, deduplication, packing, formatting.

Every operator takes DataFrames and returns DataFrames; nothing that grows with the corpus is
gathered on the driver.  Intermediate tables go to the cluster's shared folder.
"""
