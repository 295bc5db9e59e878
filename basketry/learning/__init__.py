"""Models trained on sales data: demand, price elasticity, promotion effects and customer behaviour.

Each job takes `(spark, source)`, where `source` is a built warehouse or a folder of landing
tables. Predictive models train on data before a cutoff and log holdout metrics alongside a naive baseline.
"""
