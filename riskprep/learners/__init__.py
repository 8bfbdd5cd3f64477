"""Binary classifiers with distributed training.

Spark ML fits boosted trees, support vector classifiers and, for small tables, random forests. The other
learners make passes over the data that compute aggregates of bounded size. In both cases the fitted model is a
small, JSON-serializable object that scores rows without a shuffle.
"""
