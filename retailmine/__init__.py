"""retailmine: retail analytics and tabular data mining on Apache Spark.

Sales cleaning, recency/frequency/monetary customer segmentation with k-means,
market-basket itemsets and association rules, member feature preparation,
chi-squared selection and principal components, and descriptive statistics,
all written as DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
