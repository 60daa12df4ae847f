"""Marketplace analytics on Spark.

Reports over customer accounts, orders, order items and payments of an online
marketplace, built from Spark's DataFrame operators so the same code runs on
one machine or a cluster. See :mod:`marketlens.jobs` for the runnable jobs.
"""

__version__ = "0.1.0"
