"""shoplake: a Spark batch and streaming analytics library for a two-channel retail business.

Raw store exports, ad spend and a marketplace order feed become typed staging
models, per-order roll-ups and marts for daily sales, channel sales, customers
and ad performance. A data-quality suite, run summaries, alerts and fault
injection run as DataFrame jobs too, so the same code runs on one machine or a
cluster.
"""

__version__ = "0.1.0"
