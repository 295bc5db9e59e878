"""Market basket analysis: item pairs, frequent itemsets, co-purchase clusters and item ranking.

Each job takes `(spark, source)`, where `source` is a built warehouse or a folder of landing
tables. All results are exact and include baskets of every size.
"""
