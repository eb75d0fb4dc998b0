"""DataFrame -> DataFrame operators: cleaning, contract checks, activity and latest-row picks.

They work unchanged on batch and streaming DataFrames; none of them shuffles
except the aggregations in ``activity`` and ``latest``.
"""
