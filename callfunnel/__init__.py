"""Contact-centre campaign analytics on Spark.

Turns dialler activity, commission sales, lead loads, quality reviews, billing lines, the
bank's daily ledger and index-rate replies into the datasets of a campaign dashboard: funnel
rollups, sales allocation, workforce and quality metrics, reconciliation, tariff and
index-linked billing, and month-end nowcasts.
"""
